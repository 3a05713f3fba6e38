"""A quality classifier that learns passage attention weights from document-level labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    isnotnull,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from docketflow.functions.columns import apply_arrow_udf
from docketflow.llm.attention import GatedAttention, TrainingConfig
from docketflow.llm.passages import NUM_FEATURES, randomize_letters, passage_features
from docketflow.llm.texts import apply_text_udf, batch_slices, encode_utf8
from docketflow.session import checkpoint


@dataclass(frozen=True)
class QualityClassifier:
    """A gated attention model over a text split into passages of up to ``passage_words`` words."""

    network: GatedAttention
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8_000,
        max_passages: int = 100_000,
        passage_words: int = 64,
        training: TrainingConfig = TrainingConfig(),
        garble_every: int | None = 16,
    ) -> "QualityClassifier":
        """Train on the texts in ``docs`` and the binary ``quality`` label in ``labels``.

        The network is fitted on a sample of whole labelled documents, ordered by a hash of their
        ids and limited to ``max_documents`` documents and ``max_passages`` passages in total. Spark
        samples and encodes the documents; only their features, 450 bytes per passage, are collected.

        Labelled data rarely includes gibberish formatted like prose, so one document in every
        ``garble_every`` is also added as a synthetic negative with randomized letters. These
        examples count towards ``max_passages``.

        Null labels, null ids and labels without a document are ignored. Duplicate rows count once
        and conflicting labels are averaged. With no labels, every text scores 0.5.
        """
        doc_labels = labels.filter(isnotnull("quality")).groupBy("doc_id")
        doc_labels = doc_labels.agg(avg("quality").alias("label"))
        sort_keys = [xxhash64(lit(training.seed), "doc_id"), "doc_id"]
        matched_labels = doc_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(*sort_keys).limit(max_documents)
        ranked = sampled_labels.withColumn(
            "rank", row_number().over(Window.orderBy(*sort_keys))
        )
        garble_flags = when(col("rank") % lit(garble_every) == 0, lit([False, True]))
        augmented = ranked.withColumn(
            "is_garbled", explode(garble_flags.otherwise(lit([False])))
        )

        def encode(examples: pa.StructArray) -> list[bytes | None]:
            batches = (
                examples[batch_slice].to_pylist()
                for batch_slice in batch_slices(examples.field("text"))
            )
            return [
                bag
                for batch in batches
                for bag in _extract_training_features(batch, passage_words)
            ]

        key_columns = ["rank", "is_garbled"]
        example = struct(encode_utf8("text").alias("text"), "is_garbled")
        label = when(col("is_garbled"), 0.0).otherwise(col("label")).alias("label")
        sample = docs.select("doc_id", "text").join(broadcast(augmented), "doc_id")
        bag = apply_arrow_udf(encode, example, BinaryType(), vectorized=True).alias(
            "bag"
        )
        encoded = sample.select(*key_columns, label, bag)
        bags = checkpoint(
            encoded.groupBy(*key_columns, "label").agg(F.min("bag").alias("bag"))
        )

        max_bytes = max_passages * NUM_FEATURES * np.float16().itemsize
        sizes = bags.select(*key_columns, length("bag").alias("size")).filter(
            col("size") <= max_bytes
        )
        cumulative_sizes = sizes.withColumn(
            "spent", F.sum("size").over(Window.orderBy(*key_columns))
        )
        selected_keys = cumulative_sizes.filter(col("spent") <= max_bytes).select(
            *key_columns
        )
        rows = sorted(bags.join(broadcast(selected_keys), key_columns).collect())

        network = GatedAttention.untrained(NUM_FEATURES, training).fitted(
            [
                np.frombuffer(row.bag, np.float16).reshape(-1, NUM_FEATURES)
                for row in rows
            ],
            np.array([row.label for row in rows]),
            training,
        )
        return cls(network, passage_words)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``quality`` struct: a ``score`` from 0 to 1 and per-passage ``attention`` weights.

        The score depends only on the full ``text``. Null and empty texts are scored as one empty
        passage. All rows and other columns are preserved, and no shuffle is needed.
        """

        def predict(texts: list[bytes]) -> list[tuple[float, np.ndarray]]:
            bags = passage_features(texts, self.passage_words)
            return [self.network.predict(bag) for bag in bags]

        quality = apply_text_udf(
            predict, "score double, attention array<double>", vectorized=True
        )
        return docs.withColumn("quality", quality)

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose :meth:`score` is at least ``min_score``, keeping the input columns."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.filter(col("quality.score") >= min_score).select("row.*")


def _extract_training_features(
    examples: list[dict], passage_words: int
) -> list[bytes | None]:
    """Return each example's serialized features, or None if it should be garbled but cannot be."""
    texts = [
        randomize_letters(example["text"]) if example["is_garbled"] else example["text"]
        for example in examples
    ]
    bags = iter(
        passage_features([text for text in texts if text is not None], passage_words)
    )
    return [
        None if text is None else next(bags).astype(np.float16).tobytes()
        for text in texts
    ]
