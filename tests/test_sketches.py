"""Tests that sketch estimates match the exact results within their error bounds."""

from collections import defaultdict
from datetime import timedelta

import pytest

from docketflow.jobs.summaries import approx_distinct_cases, delivered_prefilter
from docketflow.operators import sketches
from docketflow.operators.bloom import prefilter_by_keys
from docketflow.plans.deliveries import approx_latency_quantiles
from tests.helpers import poll, read_rows, receipt, collect_sorted_tuples


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir, samples):
    return odd_dir if request.param == "odd" else str(samples / "sf0.1")


def test_approx_distinct_cases_are_within_tolerance_for_every_period(spark, folder):
    exact_cases = defaultdict(set)
    for row in read_rows(folder, "receipts"):
        day = row["sent_at"].date()
        periods = {"day": day, "week": day - timedelta(day.weekday()), "total": None}
        for period in periods.items() if row["case_number"] else ():
            exact_cases[row["feed"], *period].add(row["case_number"])

    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(approx_distinct_cases(spark, folder))
    }
    assert estimates == {
        key: pytest.approx(len(cases), 0.03, 1) for key, cases in exact_cases.items()
    }


def test_latency_quantiles_are_within_one_percent_rank_error(spark, folder):
    groups = defaultdict(dict)
    for row in read_rows(folder, "receipts"):
        if row["status"] is not None and row["elapsed_ms"] is not None:
            outcome = "delivered" if row["status"] < 400 else "rejected"
            groups[row["account_id"], outcome][row["receipt_id"]] = row["elapsed_ms"]

    rows = collect_sorted_tuples(approx_latency_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        latencies = groups[row[:2]].values()
        for percentile, estimate in zip((50, 95, 99), row[3:]):
            assert estimate in latencies
            assert 100 * sum(v <= estimate for v in latencies) >= (
                percentile - 1
            ) * len(latencies)
            assert 100 * sum(v < estimate for v in latencies) <= (percentile + 1) * len(
                latencies
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr(
        "id % 2 AS account_id",
        "concat('publications:', id div 2) AS item_key",
        "200 AS status",
    )
    bloom_filter_df = sketches.build_accepted_key_filter(
        keys_df.filter("account_id = 0")
    )
    assert bloom_filter_df.count() * 64 <= 17 * 50_000
    candidates_df = sketches.probe_accepted_keys(keys_df, bloom_filter_df).filter(
        "maybe_delivered"
    )
    counts = dict(collect_sorted_tuples(candidates_df.groupBy("account_id").count()))
    assert counts[0] == 50_000
    assert counts[1] < 500


def test_prefilter_keeps_all_matches_and_shuffles_only_batch_keys(
    spark, as_if_huge, capsys
):
    filtered_df = prefilter_by_keys(
        spark.range(300_000), spark.range(0, 300_000, 3), ["id"]
    )
    assert filtered_df.filter("id % 3 = 0").count() == 100_000
    assert filtered_df.count() < 100_100
    filtered_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("status", [200, 302])
def test_delivered_prefilter_checks_polled_items_even_with_empty_filter(
    spark, data_dir, status
):
    input_dir = data_dir(
        polls=[poll(1, [{"Id": 1}, {"Id": 2}, {"Id": 1}, {}])],
        receipts=[receipt(1, "publications:1", status)],
    )
    assert collect_sorted_tuples(delivered_prefilter(spark, input_dir)) == [
        (1, "publications:1", status == 200),
        (1, "publications:2", False),
    ]
