"""Tests that running aggregates match a per-group Python loop, regardless of partitioning."""

import random
from itertools import groupby

from docketflow.operators.ordered import (
    order_groups,
    latest,
    running_max,
    position,
    previous_value,
    with_running_scans,
    total,
)
from docketflow.session import MAX_GROUP_ROWS
from tests.helpers import configured


def compute_reference_results(rows):
    results = {}
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1])), key=lambda r: r[0]
    ):
        values = []
        for _, n, value in group:
            previous = values[-1] if values else None
            values.append(value)
            non_null = [v for v in values if v is not None]
            aggregates = (
                (sum(non_null), max(non_null), non_null[-1])
                if non_null
                else (None, None, None)
            )
            results[n] = (len(values), *aggregates, previous)
    return results


def test_running_scans_match_reference(spark, at_either_size):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 12 + ["a", "z", None, f"single{n}"]),
            n,
            # The long run of nulls creates all-null slices that must carry earlier values forward.
            None if 50 < n < 250 else rng.choice([None, rng.randrange(-9, 9)]),
        )
        for n in range(300)
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        result_df = with_running_scans(
            spark.createDataFrame(rows, "key string, n int, value int"),
            ["key"],
            ["n"],
            place=position(),
            sum=total("value"),
            max=running_max("value"),
            last=latest("value"),
            before=previous_value("value"),
        )
        assert {
            row.n: tuple(row)[3:] for row in result_df.collect()
        } == compute_reference_results(rows)


def test_skewed_group_is_split_into_balanced_slices(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    conf = {
        MAX_GROUP_ROWS: "5000",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        slice_counts = (
            order_groups(skewed_df, ["key"], ["id"])
            .frame.groupBy("_slice")
            .count()
            .collect()
        )
        assert max(row["count"] for row in slice_counts) < 3000
        assert not order_groups(skewed_df.filter("key >= 0"), ["key"], ["id"]).sliced
