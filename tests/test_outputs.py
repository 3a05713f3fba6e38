"""Tests that output tables stay consistent across failed, repeated and replayed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, xxhash64

from docketflow.operators.ranges import build_range_predicate
from docketflow.session import checkpoint, resolve_output_dir, shared_folder
from docketflow.sources.outputs import KeyedTable, AppendOnlyTable, Snapshot, append_new
from tests.helpers import count_scanned_rows, collect_sorted_tuples


def make_failing_df(spark):
    return spark.range(1).select(
        raise_error("made-up failure").cast("bigint").alias("id")
    )


def test_committed_label_is_not_recomputed(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "a log"), "id bigint")
    assert collect_sorted_tuples(table.read()) == []
    table.write(spark.range(2), "first")
    table.write(spark.range(5, 6), "second")
    assert collect_sorted_tuples(table.write(make_failing_df(spark), "first")) == [
        (0,),
        (1,),
    ]
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (5,)]
    assert collect_sorted_tuples(table.read(["second"])) == [(5,)]


def test_write_rejects_path_traversal_in_label(spark, out_dir):
    with pytest.raises(ValueError):
        AppendOnlyTable(spark, out_dir).write(spark.range(1), "../elsewhere")


def test_write_rejects_directory_containing_another_table(spark, out_dir):
    spark.range(3).write.parquet(out_dir)
    with pytest.raises(ValueError, match="another table"):
        AppendOnlyTable(spark, out_dir).write(spark.range(1))
    assert spark.read.parquet(out_dir).count() == 3


def test_failed_or_partial_write_preserves_current_snapshot(spark, out_dir):
    snapshot = Snapshot(spark, out_dir)
    snapshot.write(spark.range(1))
    with pytest.raises(PySparkException):
        snapshot.write(make_failing_df(spark), "next")
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(9).write.options(**no_success_marker).parquet(
        f"{out_dir}/commit=00000003~next"
    )
    assert collect_sorted_tuples(snapshot.read()) == [(0,)]
    snapshot.write(spark.range(2), "next")
    assert (
        collect_sorted_tuples(snapshot.read())
        == collect_sorted_tuples(spark.read.parquet(out_dir), "id")
        == [(0,), (1,)]
    )
    (first_commit_dir,) = Path(out_dir).glob("_earlier/commit=00000001~*")
    assert collect_sorted_tuples(spark.read.parquet(str(first_commit_dir))) == [(0,)]


def test_upserts_keep_latest_version_across_compactions(spark, out_dir):
    table = KeyedTable(
        spark, out_dir, ["id"], "id bigint, version int", compact_every=2
    )
    expected = {}
    for version in range(6):
        keys = range(version % 3, version + 2)
        table.write(
            spark.range(keys.start, keys.stop).withColumn("version", lit(version))
        )
        expected |= dict.fromkeys(keys, version)
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert collect_sorted_tuples(table.read_matching(spark.range(1, 3))) == [
        (1, 4),
        (2, 5),
    ]
    assert sum(label.startswith("compacted") for label in table.labels()) == 2


def test_compacted_commits_are_recompacted(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["id"], "id bigint", compact_every=1)
    for key in range(5):
        table.write(spark.range(key, key + 2, numPartitions=1))
    assert collect_sorted_tuples(table.read()) == [(key,) for key in range(6)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_read_matching_prunes_scan_and_finds_late_arriving_keys(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["id"], "id bigint", compact_every=2)
    for remainder in range(3):
        table.write(spark.range(remainder, 1_500_000, 3))
    batch_df = spark.range(1_499_999, 1_500_100).union(spark.range(700_000, 700_001))
    matched_df = table.read_matching(batch_df)
    assert 0 < count_scanned_rows(matched_df) < 50_000
    assert collect_sorted_tuples(matched_df) == [(700_000,), (1_499_999,)]


def test_range_predicate_covers_sparse_ids(spark):
    edge_cases_df = spark.createDataFrame(
        [(-(2**63),), (2**63 - 1,), (None,)], "id bigint"
    )
    ids_df = spark.range(10_000).select(xxhash64("id").alias("id")).union(edge_cases_df)
    assert ids_df.filter(build_range_predicate(ids_df, "id")).count() == 10_002
    assert ids_df.filter(build_range_predicate(ids_df.limit(0), "id")).isEmpty()


def test_append_inserts_only_new_keys(spark, out_dir):
    append_new(spark.range(2).withColumn("batch", lit(1)), out_dir, ["id"])
    result_df = append_new(spark.range(3).withColumn("batch", lit(2)), out_dir, ["id"])
    assert collect_sorted_tuples(result_df) == [(0, 1), (1, 1), (2, 2)]


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert collect_sorted_tuples(checkpoint(spark.range(2))) == [(0,), (1,)]
    for directory in (spark.sparkContext.getCheckpointDir(), resolve_output_dir(spark)):
        assert Path(directory.removeprefix("file:")).is_relative_to(shared_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
