"""Jobs that archive rejected POST requests and captured responses."""

from pyspark.sql import DataFrame, SparkSession

from docketflow.operators.joins import mark_latest
from docketflow.operators.receipts import dead_letters
from docketflow.plans import sql
from docketflow.session import resolve_output_dir
from docketflow.sources.archive import archive_captures, archive_files
from docketflow.sources.loose_files import FileTree
from docketflow.sources.outputs import append_new, publish_snapshot
from docketflow.sources.tables import read_table, table_path


def dead_letter_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append rejected POST requests and their responses to ``rejected_posts``."""
    rejected = dead_letters(read_table(spark, data_dir, "receipts"))
    path = table_path(resolve_output_dir(spark, out_dir), "rejected_posts")
    return append_new(rejected, path, ["receipt_id"])


DEAD_LETTERS_SQL = f"""
SELECT receipt_id, record_id, account_id, feed, item_key, sent_at, status, body
FROM {sql.RECEIPTS} WHERE status >= 400"""


def archive_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the raw bytes of captured responses and flag the latest version of each file name."""
    path = table_path(resolve_output_dir(spark, out_dir), "response_archive")
    return _versions(archive_captures(read_table(spark, data_dir, "captures"), path))


ARCHIVED_RESPONSES_SQL = """
SELECT capture_id, account_id, file_name, octet_length(content) AS size_bytes,
    sha256(content) AS sha256,
    row_number() OVER (
        PARTITION BY account_id, file_name ORDER BY saved_at DESC, capture_id DESC) = 1 AS is_latest
FROM captures"""


def archive_response_files(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    account_id: int = 0,
) -> DataFrame:
    """Ingest a directory of one account's response files into ``response_archive``.

    Spark tasks list and read the files recursively, including empty and hidden files.
    ``archived_files`` records the source of each file, so later runs read only new or modified
    files. Unreadable files and directories are written to ``unarchived_files`` and retried on the
    next run. If these tables are inside ``source_dir``, they are excluded from the scan.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    paths = [
        table_path(out_dir, name) for name in ("response_archive", "archived_files")
    ]
    unreadable_path = table_path(out_dir, "unarchived_files")
    tree = FileTree.at(spark, source_dir, ignoring=[*paths, unreadable_path])
    archive, unreadable = archive_files(tree, account_id, *paths)
    publish_snapshot(unreadable, unreadable_path)
    return _versions(archive)


def _versions(archive: DataFrame) -> DataFrame:
    return mark_latest(
        archive, ["account_id", "file_name"], ["saved_at", "capture_id"]
    ).select(
        "capture_id", "account_id", "file_name", "size_bytes", "sha256", "is_latest"
    )
