"""Boundary tests for the polling reports, checked against hand-computed results."""

from docketflow.plans import feeds
from tests.helpers import account, at, poll, collect_sorted_tuples


def test_feed_counts_deduplicates_polls_and_counts_all_items_in_valid_responses(
    spark, data_dir
):
    polls = [
        poll(1, [1, 1, None]),
        poll(2, {"Publicacoes": [{}]}, status=399),
        poll(3, [1], status=400),
        poll(4, "<html>", "distributions"),
        poll(5, [1], status=600, run_id=2),
    ]
    assert collect_sorted_tuples(
        feeds.feed_counts(spark, data_dir(polls=polls * 2))
    ) == [
        (1, "distributions", 1, 0),
        (1, "publications", 3, 4),
        (2, "publications", 1, 1),
    ]


def test_feed_health_counts_only_status_200(spark, data_dir):
    polls = [
        poll(n, None, status=status) for n, status in enumerate([200, 201, 500, None])
    ]
    input_dir = data_dir(
        polls=[*polls, *polls, poll(9, [], "distributions", status=204)]
    )
    assert collect_sorted_tuples(feeds.feed_health(spark, input_dir)) == [
        ("distributions", 1, 0, 0, 0.0),
        ("publications", 4, 1, 1, 0.25),
    ]


def test_feed_is_marked_silent_after_more_than_72_hours_without_items(spark, data_dir):
    before_cutoff = at(microseconds=-1)
    now = at(hours=72)
    polls = [
        poll(1, [1], polled_at=at()),
        poll(2, [1], "distributions", polled_at=before_cutoff),
        poll(3, [1], account_id=2, polled_at=now),
        poll(4, [1], account_id=2, polled_at=now, status=401),
        poll(5, [], "distributions", account_id=2, polled_at=now),
    ]
    input_dir = data_dir(polls=polls, accounts=[account(1), account(2), account(3)])
    assert collect_sorted_tuples(feeds.feed_freshness(spark, input_dir)) == [
        (1, "distributions", before_cutoff, 200, before_cutoff, "silent"),
        (1, "publications", at(), 200, at(), "fresh"),
        (2, "distributions", now, 200, None, "silent"),
        (2, "publications", now, 401, now, "unauthorized"),
        (3, "distributions", None, None, None, "never_polled"),
        (3, "publications", None, None, None, "never_polled"),
    ]


def test_outage_requires_two_consecutive_failed_polls(spark, data_dir):
    statuses = [500, 399, 401, None, 599, 600, 400, 400]
    polls = [poll(n, None, status=status) for n, status in enumerate(statuses)]
    assert collect_sorted_tuples(
        feeds.poll_outages(spark, data_dir(polls=polls * 2))
    ) == [
        (2, 1, "publications", at(minutes=2), at(minutes=4), 3, 1, at(minutes=5)),
        (6, 1, "publications", at(minutes=6), at(minutes=7), 2, 0, None),
    ]


def test_churn_compares_distinct_ids_and_skips_polls_without_ids(spark, data_dir):
    ids_per_poll = [[1, 2, 2, 3], ["4"], [2, 3, 5], [9]]
    polls = [
        poll(n, [{"Id": item_id} for item_id in ids])
        for n, ids in enumerate(ids_per_poll)
    ]
    assert collect_sorted_tuples(
        feeds.poll_churn(spark, data_dir(polls=polls * 2))
    ) == [
        (0, None, 3, 0, 0),
        (2, 0, 1, 2, 1),
        (3, 2, 1, 0, 3),
    ]
