"""Boundary tests for delivery and backlog reports, with hand-computed expected results."""

from docketflow.operators import receipts as receipt_reports
from docketflow.plans import api, deliveries, progress
from docketflow.sources.tables import read_table
from tests.helpers import ack, api_doc, at, poll, receipt, record, collect_sorted_tuples


def test_latest_error_ignores_later_successes_and_missing_responses(spark, data_dir):
    rows = [receipt(1, None, 500), receipt(2, None, 404, account_id=2)]
    in_dir = data_dir(receipts=[*rows, receipt(3, None, 200), receipt(4, None, None)])
    by_account_df = deliveries.latest_error(spark, in_dir)
    assert collect_sorted_tuples(by_account_df, "receipt_id", "is_overall_last") == [
        (1, False),
        (2, True),
    ]
    overall_df = receipt_reports.get_latest_error(
        read_table(spark, in_dir, "receipts"), by=()
    )
    assert collect_sorted_tuples(overall_df, "receipt_id") == [(2,)]


def test_posts_after_acceptance_count_as_duplicates_not_retries(spark, data_dir):
    statuses = [None, 302, 201, 500, 200]
    in_dir = data_dir(
        receipts=[receipt(n, "publications:1", s) for n, s in enumerate(statuses)]
    )
    assert collect_sorted_tuples(deliveries.retry_yield(spark, in_dir)) == [
        (2, None, 1, 0, 0.0),
        (3, 302, 1, 1, 1.0),
    ]
    duplicates_df = deliveries.duplicate_deliveries(spark, in_dir)
    assert collect_sorted_tuples(
        duplicates_df, "deliveries", "first_receipt_id", "wasted_bytes"
    ) == [(2, 2, 100)]


def test_retry_after_window_is_half_open_and_excludes_throttled_request(
    spark, data_dir
):
    def make_receipt(n, second, status=200, **overrides):
        return receipt(n, None, status, sent_at=at(seconds=second), **overrides)

    rows = [
        make_receipt(1, 0, 429, headers={"retry-after": "2", "Retry-After": "10"}),
        make_receipt(2, 0),
        make_receipt(3, 9, 503, elapsed_ms=1000, headers={"Retry-After": "1"}),
        make_receipt(4, 10, 503, headers={"Retry-After": "tomorrow"}),
        make_receipt(5, 5, account_id=2),
    ]
    assert collect_sorted_tuples(
        deliveries.throttle_violations(spark, data_dir(receipts=rows * 2))
    ) == [
        (1, 1, 10, at(), 2),
        (3, 1, 1, at(seconds=10), 1),
    ]


def test_peak_concurrency_counts_previous_day_request_until_completion(spark, data_dir):
    spans = [(-90, 100_000), (5, 1000), (6, 1000), (10, 1000), (10, 0)]
    rows = [
        receipt(
            n, None, 200, sent_at=at(hours=22, seconds=second), elapsed_ms=elapsed_ms
        )
        for n, (second, elapsed_ms) in enumerate(spans)
    ]
    peaks_df = deliveries.peak_concurrency(spark, data_dir(receipts=rows))
    assert collect_sorted_tuples(peaks_df, "posts", "peak", "peak_at") == [
        (1, 1, at(hours=22, seconds=-90)),
        (3, 2, at(hours=22, seconds=5)),
    ]


def test_failure_spike_baseline_covers_exactly_previous_24_hours(spark, data_dir):
    posts = [(0, 200)] + [(24, 500)] * 5 + [(49, None)] * 5
    rows = [
        receipt(n, None, status, sent_at=at(hours=h))
        for n, (h, status) in enumerate(posts)
    ]
    spikes_df = deliveries.failure_spikes(spark, data_dir(receipts=rows))
    assert collect_sorted_tuples(
        spikes_df, "hour_start", "base_requests", "is_spike"
    ) == [
        (at(), 0, False),
        (at(hours=24), 1, True),
        (at(hours=49), 0, False),
    ]


def test_lag_and_backlog_track_items_from_arrival_to_acceptance(spark, data_dir):
    arrivals = [(1, 0), (1, 1), (2, 1), (3, 4)]
    in_dir = data_dir(
        feed_records=[
            record(n, {"Id": item_id}, polled_at=at(days=1 + day))
            for n, (item_id, day) in enumerate(arrivals)
        ],
        receipts=[
            receipt(1, "publications:1", 200, sent_at=at(days=3)),
            receipt(2, "publications:2", 302, sent_at=at(days=3)),
            receipt(3, "publications:3", 200, sent_at=at()),
        ],
    )
    two_days_ms = 2 * 86_400_000
    assert collect_sorted_tuples(progress.delivery_lag(spark, in_dir)) == [
        ("publications", at(days=1).date(), 3, 2, 1, 0, two_days_ms, two_days_ms)
    ]
    assert [
        row[3:] for row in collect_sorted_tuples(progress.backlog_daily(spark, in_dir))
    ] == [
        (1, 0, 1, 0),
        (1, 0, 2, 1),
        (0, 1, 1, 1),
        (0, 0, 1, 2),
        (1, 1, 1, 3),
    ]


def test_ack_at_acceptance_timestamp_is_not_premature(spark, data_dir):
    in_dir = data_dir(
        acks=[ack(5, {"Ids": [1, 2, 3, 3, "4"]})],
        receipts=[receipt(5, "publications:1", 200), receipt(6, "publications:2", 200)],
    )
    assert collect_sorted_tuples(
        progress.premature_acks(spark, in_dir), "ack_key", "verdict"
    ) == [
        ("2", "accepted_later"),
        ("3", "never_accepted"),
    ]


def test_large_poll_is_batched_without_losing_ids(spark, data_dir):
    in_dir = data_dir(polls=[poll(1, [{"Id": n} for n in range(200_001)])])
    batches = collect_sorted_tuples(
        progress.batch_ids(spark, in_dir), "batch_no", "ids"
    )
    assert [len(ids) for _, ids in batches] == [50] * 4000 + [1]
    assert [n for _, ids in batches for n in ids] == list(range(200_001))


def test_requests_map_to_last_downloaded_api_version_even_after_rollback(
    spark, data_dir
):
    downloads = {2: "1", 4: "1", 6: "2", 8: None, 10: "1"}
    in_dir = data_dir(
        api_docs=[
            api_doc(n, {"info": {"version": version}})
            for n, version in downloads.items()
        ],
        receipts=[
            receipt(n, None, 500 if n == 9 else 200) for n in (1, 2, 5, 6, 9, 10)
        ],
    )
    rates_df = api.rejections_by_api_version(spark, in_dir)
    assert collect_sorted_tuples(rates_df, "api_version", "requests", "rejected") == [
        (None, 1, 0),
        ("1", 3, 0),
        ("2", 2, 1),
    ]
