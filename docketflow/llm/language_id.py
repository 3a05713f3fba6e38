"""Language identification: n-gram classifiers that each predict one bit of a language's codeword.

Features are hashed byte n-grams of the lowercased words, which works for any script.
:mod:`~.output_codes` trains the per-bit classifiers and decodes their predictions.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    posexplode,
    row_number,
    xxhash64,
)

from docketflow.llm.output_codes import OutputCodeClassifier, SparseVector
from docketflow.llm.texts import apply_text_udf

UNDETERMINED = "und"

_HASH_BITS = 14
# Fibonacci hashing multiplier (2**32 / golden ratio), and masks for the first one to four bytes.
_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_MASKS = np.uint32([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF])[:, None]
_BYTES_AT_ONCE = 1 << 18
# Treat ASCII digits, punctuation and whitespace as word separators.
_SEPARATORS_AS_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
# Train on each full sampled text, plus excerpts of these lengths to simulate short texts.
_EXCERPT_CHARS = (12, 40, 160)
# Hold out every fifth sampled document per language to evaluate the classifiers.
_HOLDOUT_INTERVAL = 5
_PACKED_DTYPE = np.dtype([("places", "<u2"), ("values", "<f2")])
_PREDICTION_SCHEMA = (
    "lang string, score double, runner_up string, ambiguous boolean, corrected_bits int"
)
_MODEL_SCHEMA = """
    languages array<string>, code array<array<float>>, weights array<array<float>>,
    trust array<array<double>>, sharpness double"""


def ngram_vector(text: str) -> SparseVector:
    """Return the square-rooted relative frequencies of all hashed 1- to 4-byte n-grams in a text."""
    words = text.lower().encode().translate(_SEPARATORS_AS_SPACES).split()
    padded = b" %b   " % b" ".join(words)
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    counts = 0
    for start in range(0, len(windows), _BYTES_AT_ONCE):
        ngrams = windows[start : start + _BYTES_AT_ONCE] & _NGRAM_MASKS
        hashes = ngrams * _MULTIPLIER >> 32 - _HASH_BITS
        counts = counts + np.bincount(hashes.ravel(), minlength=1 << _HASH_BITS)
    indices = np.flatnonzero(counts > 0)
    return SparseVector(
        indices, np.sqrt(counts[indices] / (len(windows) * len(_NGRAM_MASKS)))
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identifier, with ``languages`` in the classifier's codeword order."""

    languages: tuple[str, ...]
    classifier: OutputCodeClassifier

    @classmethod
    def fit(
        cls, docs: DataFrame, max_documents: int = 4000, seed: int = 0
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` of a sample of at most ``max_documents`` rows.

        The sample is stratified with an equal quota per language so that rare languages are
        represented, and unused quota is redistributed. Hash-based sampling and feature extraction
        run in Spark; only the n-gram vectors (at most 70 kB per document) are collected. Rows with
        a null ``lang`` or no letters are skipped. The sample is deduplicated on language and text,
        and other columns are ignored.
        """
        sample = _sample_by_language(docs, max_documents, seed)
        vectors = apply_text_udf(
            lambda text: list(_serialize_examples(text)), "array<binary>"
        )
        repartitioned = sample.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "rank"
        )
        features = repartitioned.select(
            "lang", "rank", posexplode(vectors).alias("number", "vector")
        )
        rows = sorted(features.collect())

        languages = tuple(sorted({row.lang for row in rows}))
        lang_to_index = {lang: index for index, lang in enumerate(languages)}
        packed_vectors = (np.frombuffer(row.vector, _PACKED_DTYPE) for row in rows)
        classifier = OutputCodeClassifier.fit(
            [
                SparseVector(vector["places"], vector["values"])
                for vector in packed_vectors
            ],
            np.array([lang_to_index[row.lang] for row in rows], np.int64),
            np.array([row.rank % _HOLDOUT_INTERVAL == 0 for row in rows], bool),
            dimensions=1 << _HASH_BITS,
            seed=seed,
        )
        return cls(languages, classifier)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load a model written by :meth:`save`. Its predictions match the original's exactly."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        weights = np.float32(row.weights)
        shape = (len(row.languages), weights.shape[1])
        codebook = np.float32(row.code).reshape(shape)
        reliability = np.float64(row.trust).reshape(shape)
        classifier = OutputCodeClassifier(codebook, weights, reliability, row.sharpness)
        return cls(tuple(row.languages), classifier)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as one Parquet row, for use on unlabelled corpora."""
        model = self.classifier
        matrices = (
            matrix.tolist() for matrix in (model.code, model.weights, model.trust)
        )
        row = (list(self.languages), *matrices, model.sharpness)
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)

    def identify(self, docs: DataFrame, min_score_gap: float = 0.6) -> DataFrame:
        """Add or replace the ``language`` struct column, leaving other columns unchanged.

        ``lang`` is the language with the nearest codeword, with ties broken alphabetically, and
        ``score`` is its probability. A prediction is ``ambiguous`` if it beats the ``runner_up`` by
        less than ``min_score_gap``. ``corrected_bits`` counts the classifiers that disagree with
        the predicted codeword.

        Each prediction depends only on the row's full, untruncated ``text``, so there is no
        shuffle. Texts that are null or have no letters get an ambiguous ``und`` with a score of 0,
        as do all texts if the model has no languages.
        """

        def predict(text_bytes: bytes) -> tuple:
            text = text_bytes.decode(errors="replace")
            if not (self.languages and _has_letter(text)):
                return UNDETERMINED, 0.0, None, True, 0
            margins = self.classifier.margins(ngram_vector(text))
            scores = self.classifier.probabilities(margins)
            best, *second_best = np.argsort(-scores, kind="stable")[:2]
            runner_up = self.languages[second_best[0]] if second_best else None
            gap = scores[best] - scores[second_best].sum()
            corrected_bits = np.count_nonzero(margins * self.classifier.code[best] < 0)
            return (
                self.languages[best],
                scores[best],
                runner_up,
                bool(gap < min_score_gap),
                corrected_bits,
            )

        return docs.withColumn("language", apply_text_udf(predict, _PREDICTION_SCHEMA))


def _sample_by_language(docs: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample each language's first texts in hash order, returning ``lang``, ``text`` and ``rank``.

    Each language's approximate distinct count sets a hash threshold that selects about twice its
    quota. Only those texts are shuffled, once per task, regardless of language skew or duplicates.
    """
    labelled = docs.select("lang", "text", xxhash64(lit(seed), "text").alias("draw"))
    valid_docs = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    aggs = F.count("*").alias("rows"), approx_count_distinct("draw").alias("texts")
    counts = (
        valid_docs.groupBy("lang")
        .agg(*aggs)
        .sort(desc("rows"), "lang")
        .limit(size)
        .toArrow()
    )
    quota = _max_rows_per_language(counts["rows"].to_pylist(), size)

    is_sampled = (col("draw") / 2.0**64 + 0.5) * col("texts") <= 2 * quota + 20
    with_counts = valid_docs.join(
        broadcast(docs.sparkSession.createDataFrame(counts)), "lang"
    )
    sampled = with_counts.filter(is_sampled).select("lang", "text", "draw").distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return sampled.select("lang", "text", rank.alias("rank")).filter(
        col("rank") <= quota
    )


def _max_rows_per_language(counts: list[int], size: int) -> int:
    """Return the largest per-language quota that keeps the total sample within ``size`` rows."""
    for i, count in enumerate(sorted(counts)):
        if count > (quota := size // (len(counts) - i)):
            return quota
        size -= count
    return max(counts, default=0)


def _serialize_examples(text_bytes: bytes) -> Iterator[bytes]:
    text = text_bytes.decode(errors="replace")
    lengths = (length for length in _EXCERPT_CHARS if length < len(text))
    starts = {
        length: zlib.crc32(text_bytes, length) % (len(text) - length + 1)
        for length in lengths
    }
    excerpts = (text[start : start + length] for length, start in starts.items())
    for example in (text, *filter(_has_letter, excerpts)):
        yield np.rec.fromarrays(ngram_vector(example), _PACKED_DTYPE).tobytes()


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
