"""Tests for listing and reading response files on executors. All file contents are synthetic."""

import os

import pytest
from py4j.clientserver import JavaClient
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import spark_partition_id

from docketflow import cli
from docketflow.jobs.archives import archive_response_files
from docketflow.sources import loose_files
from docketflow.sources.loose_files import FileTree
from tests.helpers import read_rows, collect_sorted_tuples


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_file_tree_lists_and_reads_all_files_on_any_file_system(
    spark, tmp_path, is_mounted
):
    files = {
        "a": b"1",
        "_b/.c": b"",
        "_b/d=e/f/ação %20*.html": b"\xff\0",
        "g/_SUCCESS": b"22",
    }
    input_dir = write_files(tmp_path / "my [files]", files)
    (tmp_path / "my [files]" / "nothing").mkdir()
    subtree_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    tree = (
        FileTree.at(spark, input_dir)
        if is_mounted
        else FileTree(spark, subtree_fs, "my [files]")
    )
    expected = [
        (f"{tree.root}/{name}", len(content), content)
        for name, content in files.items()
    ]
    assert collect_sorted_tuples(
        tree.read(tree.files()), "path", "size_bytes", "content"
    ) == sorted(expected)


def test_driver_py4j_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    send_command = JavaClient.send_command
    commands = []

    def record_command(client, command, *args, **kwargs):
        # Skip `m` commands: they only release objects, and Python's GC timing is unpredictable.
        commands.extend([] if command.startswith("m") else [command])
        return send_command(client, command, *args, **kwargs)

    def count_py4j_calls(file_count):
        files = {f"{n % 40}/.{n}": b"x" * (n % 2) for n in range(file_count)}
        input_dir = write_files(tmp_path / str(file_count), files)
        commands.clear()
        assert archive_response_files(spark, input_dir).count() == file_count
        return len(commands)

    monkeypatch.setattr(JavaClient, "send_command", record_command)
    assert count_py4j_calls(3) >= count_py4j_calls(2000)


def test_large_directory_is_read_across_tasks_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loose_files, "_BYTES_PER_TASK", 500_000)
    monkeypatch.setattr(loose_files, "_BATCH_BYTES", 250)
    monkeypatch.setattr(loose_files, "_BATCH_ROWS", 7)
    tree = FileTree.at(
        spark, write_files(tmp_path, {str(n): b"x" * 100 for n in range(100)})
    )
    partition_counts = (
        tree.read(tree.files()).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 100
        and len(partition_counts) >= 10
    )


def test_rerun_reads_only_new_and_modified_files(spark, tmp_path, out_dir, monkeypatch):
    input_dir = write_files(tmp_path / "loose", {"a/page": b"old", "b/other": b"same"})
    os.utime(f"{input_dir}/a/page", (1_000, 1_000))
    archive_response_files(spark, input_dir, out_dir)

    def read_changed_only(file_system, path, original_read=loose_files._content):
        assert not path.endswith(b"other")
        return original_read(file_system, path)

    monkeypatch.setattr(loose_files, "_content", read_changed_only)
    write_files(tmp_path / "loose", {"a/page": b"newer", "c": b""})
    versions_df = archive_response_files(spark, input_dir, out_dir)
    assert collect_sorted_tuples(
        versions_df, "file_name", "size_bytes", "is_latest"
    ) == [
        ("c", 0, True),
        ("other", 4, True),
        ("page", 3, False),
        ("page", 5, True),
    ]
    source_paths = {
        row["capture_id"]: row["path"] for row in read_rows(out_dir, "archived_files")
    }
    assert (
        source_paths[versions_df.filter("size_bytes = 3").first().capture_id]
        == f"{input_dir}/a/page"
    )


@pytest.mark.parametrize("below", ["", "my [archive]"])
def test_archive_inside_input_dir_is_not_reingested(spark, tmp_path, below):
    input_dir = write_files(tmp_path, {"page": b"1", "my [archive]/beside": b"2"})
    for _ in range(2):
        versions_df = archive_response_files(spark, input_dir, f"{input_dir}/{below}")
        assert collect_sorted_tuples(versions_df, "file_name") == [
            ("beside",),
            ("page",),
        ]


def test_crash_before_index_write_creates_no_duplicates(
    spark, tmp_path, out_dir, crash_before_writing
):
    input_dir = write_files(tmp_path / "loose", {"page": b"1"})
    with crash_before_writing("archived_files"):
        archive_response_files(spark, input_dir, out_dir)
    assert archive_response_files(spark, input_dir, out_dir).count() == 1
    assert len(read_rows(out_dir, "archived_files")) == 1


def test_tolerates_symlink_loops_and_deleted_files(spark, tmp_path):
    input_dir = write_files(tmp_path, {"stays": b"1", "goes": b"2"})
    (tmp_path / "loop").symlink_to(tmp_path)
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    tree = FileTree.at(spark, input_dir)
    files_df = tree.files()
    (tmp_path / "goes").unlink()
    assert collect_sorted_tuples(tree.read(files_df), "content") == [(None,), (b"1",)]


def test_handles_single_file_empty_directory_and_missing_path(spark, tmp_path):
    assert archive_response_files(spark, str(tmp_path)).isEmpty()
    file_path = write_files(tmp_path, {"page": b"1"}) + "/page"
    assert collect_sorted_tuples(
        archive_response_files(spark, file_path), "file_name"
    ) == [("page",)]
    with pytest.raises(FileNotFoundError):
        archive_response_files(spark, str(tmp_path / "missing"))


def test_non_utf8_names_stay_distinct_and_named_pipes_are_skipped(spark, tmp_path):
    files = {
        os.fsdecode(b"a\xe7/p\xe3o"): b"1",
        os.fsdecode(b"a\xe7/p\xf5o"): b"22",
        "pão": b"",
    }
    input_dir = write_files(tmp_path, files)
    os.mkfifo(tmp_path / "pipe")
    actual = collect_sorted_tuples(
        archive_response_files(spark, input_dir), "file_name", "size_bytes", "is_latest"
    )
    assert actual == [(r"p\xe3o", 1, True), (r"p\xf5o", 2, True), ("pão", 0, True)]


def test_size_lookups_in_large_directory_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loose_files, "_NAMES_PER_TASK", 10)
    files_df = FileTree.at(
        spark, write_files(tmp_path, {str(n): b"x" for n in range(100)})
    ).files()
    partition_sizes = files_df.groupBy(spark_partition_id()).sum("size_bytes").collect()
    assert sum(size for _, size in partition_sizes) == 100 and len(partition_sizes) >= 8


def test_file_modified_after_listing_is_read_as_new_version(spark, tmp_path):
    tree = FileTree.at(spark, write_files(tmp_path, {"page": b"old"}))
    files_df = tree.files()
    write_files(tmp_path, {"page": b"newer"})
    os.utime(tmp_path / "page", ns=(7_000, 7_000))
    contents_df = tree.read(files_df)
    assert collect_sorted_tuples(
        contents_df, "content", "size_bytes", "modified_ns"
    ) == [(b"newer", 5, 7_000)]


def test_unreadable_paths_are_reported_and_retried(
    spark, tmp_path, out_dir, monkeypatch
):
    files = {
        "fine": b"1",
        "flaky": b"2",
        "locked": b"3",
        "shut/page": b"4",
        "huge": b"5" * 11,
    }
    input_dir = write_files(tmp_path / "loose", files)
    command = ["archive_response_files", "--input", input_dir, "--output", out_dir]

    def failing_read(file_system, path, original_read=loose_files._content):
        if path.endswith(b"locked"):
            raise PermissionError("no access")
        if path.endswith(b"flaky") and not (tmp_path / "tried").exists():
            (tmp_path / "tried").touch()
            raise TimeoutError("too slow")
        return original_read(file_system, path)

    def failing_list(file_system, entry, original_list=loose_files._list):
        if entry.raw_path.endswith(b"shut"):
            raise PermissionError("no entry")
        return original_list(file_system, entry)

    def get_archived_names():
        return sorted(
            row["file_name"] for row in read_rows(out_dir, "response_archive")
        )

    with monkeypatch.context() as patch, pytest.raises(
        SystemExit, match="be read: 3; see"
    ):
        patch.setattr(loose_files, "_content", failing_read)
        patch.setattr(loose_files, "_list", failing_list)
        patch.setattr(loose_files, "_MAX_FILE_BYTES", 10)
        cli.main(command)
    assert get_archived_names() == ["fine", "flaky"]
    assert sorted(
        tuple(row.values())[:3] for row in read_rows(out_dir, "unarchived_files")
    ) == [
        (f"{input_dir}/huge", 11, "a row cannot hold more than 10 bytes"),
        (f"{input_dir}/locked", 1, "PermissionError: no access"),
        (f"{input_dir}/shut", None, "PermissionError: no entry"),
    ]

    cli.main(command)
    assert get_archived_names() == ["fine", "flaky", "huge", "locked", "page"]
    assert read_rows(out_dir, "unarchived_files") == []
