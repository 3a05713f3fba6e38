"""Input table schemas, with batch and streaming readers.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory. The
log tables (polls, records, receipts, acks and portal steps) may contain exact duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketflow.sources.files import has_files, is_file

SCHEMAS = {
    "accounts": """
        account_id bigint, pub_user string, pub_secret_ref string, dist_user string,
        dist_secret_ref string, sink_url string, sink_token_ref string, provider_url string,
        portal_user string""",
    "deployments": """
        account_id bigint, pub_poll_path string, pub_confirm_path string, dist_poll_path string,
        dist_confirm_path string, secret_names array<string>""",
    "polls": """
        poll_id bigint, run_id bigint, account_id bigint, feed string, envelope_key string,
        polled_at timestamp_ntz, elapsed_ms int, status int, body string, error string""",
    "feed_records": """
        record_id bigint, run_id bigint, account_id bigint, feed string, pos int,
        polled_at timestamp_ntz, item string""",
    "receipts": """
        receipt_id bigint, record_id bigint, run_id bigint, account_id bigint, feed string,
        item_key string, case_number string, sent_at timestamp_ntz, elapsed_ms int,
        request_bytes int, status int, headers map<string, string>, body string, error string""",
    "skipped_records": "record_id bigint, reason string",
    "acks": """
        ack_id bigint, run_id bigint, account_id bigint, feed string, sent_at timestamp_ntz,
        payload string, status int, error string""",
    "folders": """
        folder_id bigint, account_id bigint, case_number string, opened_at timestamp_ntz,
        closed_at timestamp_ntz""",
    "case_documents": """
        document_id bigint, account_id bigint, item_key string, descricao string, ativo boolean,
        handle_pasta bigint, tipo_documento string, data_documento string,
        created_at timestamp_ntz""",
    "portal_steps": """
        run_id bigint, step string, account_id bigint, started_at timestamp_ntz, base_url string,
        url_ref string, base_headers map<string, string>, headers map<string, string>,
        form_fields array<struct<key: string, value: string>>, status int, body string,
        error string""",
    "redirects": """
        hop_id bigint, account_id bigint, seen_at timestamp_ntz, url string, status int,
        next_ref string""",
    "captures": """
        capture_id bigint, account_id bigint, file_name string, saved_at timestamp_ntz, status int,
        content binary""",
    "api_docs": """
        doc_id bigint, account_id bigint, fetched_at timestamp_ntz, url string, status int,
        body string, error string""",
}

# These tables are read as empty if they are missing from the data directory.
_OPTIONAL_TABLES = ("deployments", "skipped_records")


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path. Job outputs use the same layout, so they can be read as inputs."""
    return f"{base_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return has_files(spark, data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name])
    if name in _OPTIONAL_TABLES and not has_table(spark, data_dir, name):
        return reader.parquet().filter("false")
    return _select_schema_columns(reader.parquet(table_path(data_dir, name)), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a file stream, optionally limited to about ``batch_bytes`` per batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if is_file(spark, table_path(data_dir, name)):
        # The streaming file source only accepts a single file through a glob pattern.
        return reader.parquet(table_path(data_dir, f"{{{name}}}"))
    return _select_schema_columns(reader.parquet(table_path(data_dir, name)), name)


def _select_schema_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns, dropping any extras added by partition discovery."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return df if df.columns == columns else df.select(*columns)
