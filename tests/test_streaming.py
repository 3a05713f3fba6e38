"""Streaming results match their batch definitions regardless of arrival order or restarts."""

import pytest

from docketflow.operators.envelopes import explode_items_with_id
from docketflow.operators.records import ITEM_KEY_COLUMNS
from docketflow.sources.tables import read_table
from docketflow.streaming import polls, receipts
from docketflow.streaming.batches import Pace
from tests.helpers import ack, assert_matches_sql, at, receipt, collect_sorted_tuples
from tests.odd_tables import generate_edge_case_tables

ONE_FILE_PER_TRIGGER = Pace(batch_bytes=1)

STREAMS = {
    "new_items": (polls.stream_new_items, polls.NEW_ITEMS_SQL),
    "hourly_feed_health": (polls.stream_feed_health, polls.HOURLY_FEED_HEALTH_SQL),
    "delivery_ledger": (receipts.stream_delivery_ledger, receipts.DELIVERY_LEDGER_SQL),
    "failure_bursts": (receipts.stream_failure_bursts, receipts.FAILURE_BURSTS_SQL),
    "ack_matches": (receipts.stream_ack_match, receipts.ACK_MATCHES_SQL),
}


@pytest.mark.parametrize("table", STREAMS)
def test_stream_matches_batch_on_sample_tables(spark, samples, table):
    job, sql = STREAMS[table]
    input_dir = str(samples / "sf0.01")
    assert_matches_sql(job(spark, input_dir), sql, input_dir)


@pytest.mark.parametrize("table", STREAMS)
def test_stream_handles_late_data_duplicates_and_crash(
    spark, data_dir, out_dir, crash_before_writing, table
):
    job, sql = STREAMS[table]
    tables = generate_edge_case_tables(seed=2)

    def append_batch(batch_index):
        return data_dir(
            **{
                name: tables[name][batch_index::3]
                for name in ("polls", "receipts", "acks")
            }
        )

    input_dir = data_dir(feed_records=tables["feed_records"][:40])
    job(spark, append_batch(0), out_dir)
    with crash_before_writing(table):
        job(spark, append_batch(1), out_dir)
    append_batch(2)
    append_batch(0)
    result_df = job(spark, input_dir, out_dir, ONE_FILE_PER_TRIGGER)

    if table == "new_items":
        # Each item is emitted from whichever poll arrived first, so only its key is deterministic.
        polled_items_df = explode_items_with_id(read_table(spark, input_dir, "polls"))
        assert set(collect_sorted_tuples(result_df)) <= set(
            collect_sorted_tuples(polled_items_df, *result_df.columns)
        )
        result_df = result_df.select(*ITEM_KEY_COLUMNS)
        sql = f"SELECT {', '.join(ITEM_KEY_COLUMNS)} FROM ({sql})"
    assert_matches_sql(result_df, sql, input_dir)


def test_late_failure_merges_two_bursts(spark, data_dir, out_dir):
    def run_with_failures(*minutes):
        input_dir = data_dir(
            receipts=[receipt(minute, None, 500) for minute in minutes]
        )
        bursts_df = receipts.stream_failure_bursts(spark, input_dir, out_dir)
        return collect_sorted_tuples(bursts_df, "started_at", "ended_at", "failures")

    assert run_with_failures(0, 20) == [
        (at(), at(), 1),
        (at(minutes=20), at(minutes=20), 1),
    ]
    assert (
        run_with_failures(10, 20) == run_with_failures() == [(at(), at(minutes=20), 3)]
    )


def test_late_ack_updates_match(spark, data_dir, out_dir):
    def run_with_acks(*minutes):
        input_dir = data_dir(acks=[ack(minute, {"Ids": [1]}) for minute in minutes])
        return collect_sorted_tuples(
            receipts.stream_ack_match(spark, input_dir, out_dir), "ack_id", "delay_ms"
        )

    data_dir(receipts=[receipt(1, "publications:1", 200)])
    assert run_with_acks(0, 62) == [(None, None)]
    assert run_with_acks(61) == [(61, 3_600_000)]
    assert run_with_acks(1) == run_with_acks(30) == [(1, 0)]
