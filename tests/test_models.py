"""Tests for model accuracy on holdout data, data leakage, and handling of very small datasets."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from docketflow.models.anomalies import score_poll_anomalies
from docketflow.models.error_kinds import choose_exemplars, cluster_error_bodies
from docketflow.models.failure_risk import predict_delivery_failure
from docketflow.models.volume import forecast_feed_volume
from tests.helpers import at, poll, read_rows, receipt, record, collect_sorted_tuples


def area_under_roc(predictions: pd.DataFrame) -> float:
    ranks = predictions["failure_probability"].rank()[predictions["failed"]]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(predictions) - len(ranks))


@pytest.mark.parametrize("size, floor", [("sf0.01", 0.6), ("sf0.1", 0.65)])
def test_failure_model_meets_minimum_auc_on_holdout(spark, samples, size, floor):
    predictions = predict_delivery_failure(spark, str(samples / size)).toPandas()
    receipts = read_rows(samples / size, "receipts")
    sent_dates = {row["receipt_id"]: row["sent_at"].date() for row in receipts}
    cutoff = max(sent_dates.values()) - timedelta(20)
    assert sorted(predictions["receipt_id"]) == sorted(
        n for n, day in sent_dates.items() if day >= cutoff
    )
    assert predictions["failure_probability"].between(0, 1).all()
    assert area_under_roc(predictions) >= floor


@pytest.mark.parametrize(
    "past, expected", [([], 0.5), ([200, 302], 0.0), ([500, None], 1.0)]
)
def test_empty_or_single_class_training_data_predicts_base_rate(
    spark, data_dir, past, expected
):
    training = [receipt(n, None, status) for n, status in enumerate(past)]
    holdout = [
        receipt(n, None, n, sent_at=at(days=21), account_id=n) for n in (200, 500)
    ]
    predictions_df = predict_delivery_failure(
        spark, data_dir(receipts=training + holdout * 2)
    )
    assert collect_sorted_tuples(predictions_df) == [
        (200, False, expected),
        (500, True, expected),
    ]


def test_forecast_outperforms_daily_mean_baseline(spark, samples):
    records = {
        row["record_id"]: row for row in read_rows(samples / "sf0.1", "feed_records")
    }
    counts = Counter((row["feed"], row["polled_at"].date()) for row in records.values())
    rows = collect_sorted_tuples(forecast_feed_volume(spark, str(samples / "sf0.1")))
    assert len(rows) == 28
    assert all(actual == counts[feed, day] for feed, day, actual, _ in rows)

    cutoff = min(row[1] for row in rows)
    training_days = (cutoff - min(day for _, day in counts)).days
    daily_mean = Counter()
    for (feed, day), count in counts.items():
        daily_mean[feed] += count / training_days if day < cutoff else 0
    abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert abs_error <= 0.85 * sum(
        abs(actual - daily_mean[feed]) for feed, _, actual, _ in rows
    )


def test_holdout_data_does_not_leak_into_forecast(spark, data_dir):
    holdout = [
        record(n, {}, polled_at=at(days=14), feed="distributions") for n in range(1, 50)
    ]
    input_dir = data_dir(feed_records=holdout)
    assert collect_sorted_tuples(
        forecast_feed_volume(spark, input_dir), "actual", "forecast"
    ) == [(49, 0.0)]
    data_dir(feed_records=[record(0, {})])
    forecasts = collect_sorted_tuples(
        forecast_feed_volume(spark, input_dir), "feed", "forecast"
    )
    assert forecasts == [("distributions", 0.0)] * 14 + [("publications", 1.0)] * 14


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_error_clusters_align_with_withheld_status_codes(spark, samples, out_dir, size):
    status_counts = defaultdict(Counter)
    for _, status, cluster_id in collect_sorted_tuples(
        cluster_error_bodies(spark, str(samples / size), out_dir)
    ):
        status_counts[cluster_id][status] += 1
    cluster_sizes = {
        cluster_id: counts.total() for cluster_id, counts in status_counts.items()
    }
    assert set(cluster_sizes) <= set(range(20))
    assert sum(max(counts.values()) for counts in status_counts.values()) >= 0.8 * sum(
        cluster_sizes.values()
    )
    summary = read_rows(out_dir, "error_kinds")
    assert {row["cluster_id"]: row["receipts"] for row in summary} == cluster_sizes


@pytest.mark.parametrize(
    "bodies", [[], ["404", "500"], ["Pasta 12 não há", "PASTA 98 NÃO HÁ"]]
)
def test_error_clustering_ignores_case_and_digits(spark, data_dir, bodies):
    receipts = [
        receipt(n, None, 400, body=body) for n, body in enumerate([*bodies, "", None])
    ]
    cluster_ids = collect_sorted_tuples(
        cluster_error_bodies(spark, data_dir(receipts=receipts * 2)), "cluster_id"
    )
    assert cluster_ids == [(0,)] * len(bodies)


def test_high_cardinality_error_gets_exemplar_regardless_of_shortlist_size(spark):
    repeated_messages = [(f"failure{n} message", 20) for n in range(10)]
    unique_messages = [
        (f"deadlock in method{n} stack trace transaction", 1) for n in range(600)
    ]
    messages_df = spark.createDataFrame(
        repeated_messages + unique_messages, "wording string, receipts bigint"
    )
    exemplars = choose_exemplars(messages_df, kinds=4)
    assert any("deadlock" in exemplar for exemplar in exemplars)
    assert choose_exemplars(messages_df, kinds=4, shortlist=1) == exemplars


def test_injected_anomalies_are_detected_and_labeled(spark, data_dir):
    rng = random.Random(7)

    def make_poll(poll_id, item_count, **overrides):
        overrides = {"elapsed_ms": rng.randrange(150, 300)} | overrides
        return poll(poll_id, [{"Id": 1}] * item_count, **overrides)

    low_volume = [make_poll(n, rng.randrange(3, 7)) for n in range(100)]
    high_volume = [
        make_poll(n, rng.randrange(300, 500), account_id=2) for n in range(100, 140)
    ]
    anomalies = [
        poll(200, [0] * 400, elapsed_ms=200),
        make_poll(201, 4, elapsed_ms=20_000),
        poll(202, [{"Texto": "x" * 5000}] * 4),
        # Synthetic truncated response.
        poll(203, low_volume[0]["body"][:-1]),
    ]
    non_anomalies = [make_poll(300, 5, account_id=3), poll(301, None, status=None)]
    scored_df = score_poll_anomalies(
        spark, data_dir(polls=low_volume + high_volume + anomalies * 2 + non_anomalies)
    )
    assert scored_df.count() == 146
    assert collect_sorted_tuples(
        scored_df.where("is_anomaly"), "poll_id", "signal"
    ) == [
        (200, "volume"),
        (201, "response_time"),
        (202, "body_size"),
        (203, "unreadable"),
    ]
