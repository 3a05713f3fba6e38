"""Store downloaded JSON documents as UTF-8 JSON Lines, readable by people and standard tools.

Each line is an object with the download's metadata followed by the ``document`` itself, embedded
as JSON rather than as a string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    rtrim,
    split,
    struct,
    to_json,
)

from docketflow.functions.columns import evaluate_once
from docketflow.functions.json_text import normalize_json
from docketflow.operators.downloads import Downloads
from docketflow.operators.joins import join_lookup
from docketflow.sources.files import has_files

_HEADER_SCHEMA = "doc_id bigint, account_id bigint, fetched_at timestamp_ntz"
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_DOCUMENT_KEY = ',"document":'


def save_documents(downloads: DataFrame | Downloads, path: str) -> None:
    """Append each successful download that parses as JSON, skipping those already saved."""
    docs, bodies = Downloads.of(downloads)
    if has_files(docs.sparkSession, path):
        docs = docs.join(read_documents(docs.sparkSession, path), "doc_id", "left_anti")
    document = evaluate_once(normalize_json("body")).alias("document")
    valid_bodies = bodies.select("digest", document).filter("document IS NOT NULL")
    header = to_json(struct("doc_id", "account_id", "fetched_at"), _TIMESTAMP_OPTIONS)
    line = concat(rtrim(header, lit("}")), lit(_DOCUMENT_KEY), "document", lit("}"))
    lines = join_lookup(docs, valid_bodies, ["digest"], "inner").select(line)
    lines.write.mode("append").text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read saved downloads as ``doc_id``, ``account_id``, ``fetched_at`` and ``document`` text."""
    header = get("parts", 0)
    rest = get("parts", 1)
    return (
        spark.read.text(path)
        .select(split("value", _DOCUMENT_KEY, 2).alias("parts"))
        .select(
            from_json(
                concat(header, lit("}")), _HEADER_SCHEMA, _TIMESTAMP_OPTIONS
            ).alias("header"),
            left(rest, length(rest) - 1).alias("document"),
        )
        .select("header.*", "document")
    )
