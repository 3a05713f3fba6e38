"""Tests that skew-aware joins match their brute-force equivalents."""

import random

import pytest
from pyspark.sql.functions import col, lit, nullif

from docketflow.operators import joins, ordered
from docketflow.operators.joins import (
    join_aggregated,
    join_as_of,
    join_covering_intervals,
    join_lookup,
)
from tests.helpers import configured, collect_sorted_tuples


def test_lookup_join_allows_aqe_skew_split_after_aggregation(spark, capsys):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(1000).groupBy("id").count().withColumnRenamed("id", "key")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, conf):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"])
        assert joined_df.toArrow().num_rows == 60_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_aggregate_join_reshuffles_only_for_skewed_keys(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 5 = 0, 0, id) AS key", "id"
    )
    aggregated_df = spark.range(0, 60_000, 1, 8).groupBy(col("id").alias("key")).count()
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }

    def get_executed_plan(df):
        joined_df = join_aggregated(df, aggregated_df, ["key"])
        assert sorted(
            joined_df.toArrow()["id"].to_pylist()
        ) == get_ids_with_non_null_key(df)
        return (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Initial Plan")[0]
        )

    def get_ids_with_non_null_key(df):
        return sorted(df.dropna().toArrow()["id"].to_pylist())

    with configured(spark, conf):
        assert "skew=true" in get_executed_plan(skewed_df)
        # Null join keys never match, so they don't count as skew regardless of frequency.
        unskewed_plan = get_executed_plan(
            skewed_df.withColumn("key", nullif("key", lit(0)))
        )
        assert unskewed_plan.count("Exchange hashpartitioning") == 2


def test_as_of_join_matches_latest_change_at_or_before_row_time(spark, at_either_size):
    events_df = spark.createDataFrame(
        [(1, 9, 1), (1, 10, 2), (1, 19, 3), (1, 20, 4), (1, 99, 5), (2, 50, 6)],
        "key int, at int, id int",
    )
    changes_df = spark.createDataFrame(
        [(1, 10, "a"), (1, 20, "b"), (1, 100, "c")], "key int, at int, value string"
    )
    joined_df = join_as_of(events_df, changes_df, ["key"], "at", "id", "value")
    assert [value for _, value in collect_sorted_tuples(joined_df, "id", "value")] == [
        None,
        "a",
        "a",
        "b",
        "b",
        None,
    ]


@pytest.mark.parametrize("span_count", [30, 200])
def test_interval_join_matches_brute_force(spark, at_either_size, span_count):
    rng = random.Random(5)

    def random_point():
        return rng.choice([0, 0, 0, -(2**40), 2**55]) + rng.randrange(-20, 20)

    points = [(rng.randrange(4), n, random_point()) for n in range(300)]
    intervals = [
        (
            rng.randrange(3),
            start,
            rng.choice([None, start, start + 1, random_point(), random_point()]),
            n,
        )
        for n, start in enumerate(random_point() for _ in range(span_count))
    ]
    expected = []
    for key, n, point in points:
        matches = [
            v
            for k, start, end, v in intervals
            if k == key and start <= point and (end is None or point < end)
        ]
        expected.append((n, len(matches), max(matches, default=None)))

    joined_df = join_covering_intervals(
        spark.createDataFrame(points, "key int, id int, at bigint"),
        spark.createDataFrame(
            intervals, "key int, start bigint, end bigint, value int"
        ),
        ["key"],
        "id",
    )
    assert collect_sorted_tuples(joined_df, "id", "covering", "value") == expected


def test_checkpoint_dir_is_required_even_for_small_groups(spark, monkeypatch):
    def raise_missing_checkpoint_dir(_):
        raise ValueError("set spark.checkpoint.dir")

    df = spark.range(1).selectExpr("id", "id AS at")
    for module in (joins, ordered):
        monkeypatch.setattr(module, "shared_folder", raise_missing_checkpoint_dir)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        join_as_of(df, df.selectExpr("*", "1 AS value"), ["id"], "at", "id", "value")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ordered.order_groups(df, ["id"], ["at"])
