"""Training data pipeline: filter, deduplicate, redact and batch raw documents.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but
the last return the ``documents`` schema, with ``n_chars`` recomputed for modified text. Any extra
columns are dropped. Empty input produces empty output.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from docketflow.llm.bpe import Vocabulary
from docketflow.llm.length_buckets import pack_token_ids
from docketflow.llm.line_chunks import remove_repeated_chunks
from docketflow.llm.personal_data import redact_personal_data
from docketflow.llm.quality_classifier import QualityClassifier
from docketflow.llm.queries import MIN_QUALITY_SCORE
from docketflow.llm.simhash import drop_near_duplicates
from docketflow.llm.tables import read_corpus, read_training_labels
from docketflow.llm.texts import has_word
from docketflow.session import resolve_output_dir
from docketflow.sources.files import qualify_path
from docketflow.sources.outputs import AppendOnlyTable
from docketflow.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty, and very long text is scored on all its passages. Duplicate rows
    and rows sharing an id are scored independently. If there are no labels, all rows are kept.
    """
    classifier = QualityClassifier.fit(docs, read_training_labels(spark, sf_dir))
    return classifier.keep(docs.select(COLUMNS), MIN_QUALITY_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, and drop documents left without words as a result.

    Rows with null or empty input text, rows with a null id and duplicate rows are kept. Texts
    sharing an id are ordered by hash, and very long text is scanned in full.
    """
    deduplicated_df = remove_repeated_chunks(docs.select(COLUMNS))
    is_emptied = (size("removed_chunks") > 0) & ~has_word("text")
    return _with_updated_char_count(
        deduplicated_df.filter(~is_emptied), "removed_chunks"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates.

    Null and empty texts form one group, and very long text is fingerprinted in full. Among rows
    sharing an id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders.

    All rows are kept and redacted independently, regardless of length. Null text stays null.
    """
    return _with_updated_char_count(
        redact_personal_data(docs.select(COLUMNS)), "personal_spans"
    )


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and build length-bucketed batches of padded token ids and masks.

    Very long text is split into multiple sequences. Text with no tokens gets a row but no batch.
    Duplicate rows are counted once, but distinct texts sharing an id are all batched.
    """
    return pack_token_ids(docs, vocabulary=Vocabulary())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_redaction", redact),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batches.

    Each stage is committed to ``<out_dir>/<stage>.parquet`` and read back for the next. Rerunning
    with the same ``out_dir`` resumes after the last completed stage, or raises ``ValueError`` if
    the existing output came from a different corpus. ``out_dir`` defaults to a new directory under
    ``spark.checkpoint.dir``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    docs = read_corpus(spark, sf_dir)
    corpus_id = hashlib.sha256(qualify_path(spark, sf_dir).encode()).hexdigest()[:16]
    for name, stage in STAGES:
        table = AppendOnlyTable(spark, table_path(output_dir, name))
        if not (committed_corpus_ids := table.labels()):
            table.write(stage(spark, docs, sf_dir), corpus_id)
        elif committed_corpus_ids != [corpus_id]:
            raise ValueError(
                f"{table.path} was made from another corpus; choose another output"
            )
        docs = table.read()
    return docs


def _with_updated_char_count(docs: DataFrame, changes_col: str) -> DataFrame:
    n_chars = when(size(changes_col) > 0, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(COLUMNS)
