"""Save and search downloaded API descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    json_array_length,
    json_object_keys,
)

from docketflow.functions.columns import case_when
from docketflow.operators.api_search import find_json_key
from docketflow.operators.downloads import Downloads
from docketflow.operators.joins import mark_latest
from docketflow.protocol import INSERT_DOCUMENT
from docketflow.session import resolve_output_dir
from docketflow.sources.json_lines import read_documents, save_documents
from docketflow.sources.outputs import publish_snapshot
from docketflow.sources.tables import read_table, table_path

_DOCUMENTS_FILE = "documents.jsonl"

# Maps the first character of a valid JSON value to its type; any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def api_description_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    needle: str = INSERT_DOCUMENT,
) -> DataFrame:
    """Save each parseable description and find a key containing ``needle`` in its top two levels.

    Writes ``documents.jsonl`` and ``search_results``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    docs = Downloads.of(read_table(spark, data_dir, "api_docs")).checkpointed()
    save_documents(docs, f"{out_dir}/{_DOCUMENTS_FILE}")
    return publish_snapshot(
        find_json_key(docs, needle), table_path(out_dir, "search_results")
    )


def json_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save every valid JSON download to ``documents.jsonl`` and return all saved documents.

    The output is append-only, so a failed download never overwrites a successful one.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/{_DOCUMENTS_FILE}"
    save_documents(read_table(spark, data_dir, "api_docs"), path)
    saved_df = mark_latest(
        read_documents(spark, path), ["account_id"], ["fetched_at", "doc_id"]
    )
    document = col("document")
    root_type = case_when(
        ((document.startswith(c), t) for c, t in _JSON_TYPE_BY_FIRST_CHAR.items()),
        "number",
    )
    member_count = coalesce(
        array_size(json_object_keys(document)), json_array_length(document)
    )
    return saved_df.select(
        "doc_id",
        "account_id",
        root_type.alias("root_type"),
        member_count.alias("member_count"),
        "is_latest",
        "document",
    )
