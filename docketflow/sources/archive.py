"""An archive that keeps every version of every saved response, byte for byte.

File names are stored only as column values and never used as paths, which prevents path traversal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, lit, sha2, substring_index, xxhash64

from docketflow.functions.times import from_micros
from docketflow.session import checkpoint
from docketflow.sources.loose_files import FileTree
from docketflow.sources.outputs import AppendOnlyTable, append_new

_ARCHIVED_FILE_SCHEMA = """
    capture_id bigint, account_id bigint, path string, size_bytes bigint, modified_ns bigint"""


def archive_files(
    tree: FileTree, account_id: int, path: str, index_path: str
) -> tuple[DataFrame, DataFrame]:
    """Archive every file in ``tree`` to ``path``; return the archive and the unreadable files.

    A file version's ``capture_id`` is derived from its path, size and modification time. The index
    at ``index_path`` records these, so that later calls open only new, changed or not yet read
    files, and each capture can be traced to its source directory.
    Failed reads are retried once, after all other files.
    """
    index = AppendOnlyTable(tree.spark, index_path, _ARCHIVED_FILE_SCHEMA)
    account_col = lit(account_id).cast("bigint")
    version_hash = xxhash64(account_col, "raw_path", "size_bytes", "modified_ns")
    id_columns = {"capture_id": version_hash, "account_id": account_col}

    def append_to_archive(files: DataFrame) -> DataFrame:
        captures = files.filter("content IS NOT NULL").select(
            *(value.alias(name) for name, value in id_columns.items()),
            substring_index("path", "/", -1).alias("file_name"),
            from_micros(expr("modified_ns DIV 1000")).alias("saved_at"),
            lit(None).cast("int").alias("status"),
            "content",
        )
        return archive_captures(captures, path)

    source_files = tree.files().withColumns(id_columns)
    new_files = checkpoint(source_files.join(index.read(), "capture_id", "left_anti"))
    archive = append_to_archive(tree.read(new_files))
    retry_files = checkpoint(new_files.join(archive, "capture_id", "left_anti"))
    if not retry_files.isEmpty():
        retry_files = checkpoint(tree.read(retry_files))
        archive = append_to_archive(retry_files)
    archived_files = new_files.join(archive, "capture_id", "left_semi")
    index.write(archived_files.select(*id_columns, "path", "size_bytes", "modified_ns"))
    return archive, retry_files.filter("error IS NOT NULL").select(
        "path", "size_bytes", "error"
    )


def archive_captures(
    captures: DataFrame, path: str, keys: Sequence[str] = ("capture_id",)
) -> DataFrame:
    """Append captures not yet archived, with their size and SHA-256, and return the archive."""
    with_metadata = captures.withColumns(
        {"size_bytes": length("content").cast("bigint"), "sha256": sha2("content", 256)}
    )
    return append_new(with_metadata, path, keys)
