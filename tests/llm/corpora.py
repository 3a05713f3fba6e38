"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from docketflow.llm.tables import SCHEMAS

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "no break em\x1cfile\x85next",
    "Café İstanbul ΟΔΟΣ ẞ 𝒜 👩‍👩‍👧 日本語。",
    "nul\x00byte and\r\nWindows lines.\r\n",
    "\n\nsame line.\nsame line.\n\nsame line.\n",
]


def frame(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def write_corpus(spark, corpus_dir, **tables):
    """Write the given rows as Parquet tables and return the corpus directory."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count):
    letters = "etaoinshrdlu"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def random_sentences(rng: random.Random, count):
    return [" ".join(random_words(rng, 12)).capitalize() + "." for _ in range(count)]


def read_sample_texts(sample_dir):
    """Read the ``(doc_id, text)`` pairs from a sample directory."""
    table = pq.read_table(sample_dir / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_executed_plan(df):
    """Run the query and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
