"""Streaming jobs that process incoming polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from docketflow.operators.envelopes import explode_items_with_id, with_outcome
from docketflow.operators.polling import compute_hourly_health
from docketflow.operators.records import ITEM_KEY_COLUMNS, parse_records_with_id
from docketflow.plans import sql
from docketflow.session import checkpoint, resolve_output_dir
from docketflow.sources.outputs import (
    KeyedTable,
    AppendOnlyTable,
    Snapshot,
    get_state_dir,
)
from docketflow.sources.tables import read_table, table_path
from docketflow.streaming.batches import AVAILABLE_NOW, Pace, deduplicate_batch

_NEW_ITEMS_SCHEMA = """
    account_id bigint, feed string, item_id bigint, poll_id bigint, polled_at timestamp_ntz"""
_HOURLY_HEALTH_SCHEMA = """
    feed string, hour_start timestamp_ntz, polls bigint, answered_200 bigint, unauthorized bigint,
    no_reply bigint, items bigint, max_elapsed_ms int"""
_HOURLY_COUNTS = ("polls", "answered_200", "unauthorized", "no_reply", "items")


def stream_new_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each unseen item to ``new_items`` exactly once, even if multiple polls return it.

    Stored records serve as a static baseline; their keys are extracted on the first run only.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    state_dir = get_state_dir(out_dir, "new_items")
    output_table = AppendOnlyTable(
        spark, table_path(out_dir, "new_items"), _NEW_ITEMS_SCHEMA
    )
    history_df = parse_records_with_id(read_table(spark, data_dir, "feed_records"))
    seen_table = KeyedTable(
        spark,
        f"{state_dir}/known",
        ITEM_KEY_COLUMNS,
        history_df.select(*ITEM_KEY_COLUMNS).schema,
    )
    seen_table.write(history_df.select(*ITEM_KEY_COLUMNS).distinct(), "history")

    def append_new_items(batch_df: DataFrame, label: str) -> None:
        earliest_df = batch_df.groupBy(*ITEM_KEY_COLUMNS).agg(
            F.min(struct("polled_at", "poll_id")).alias("first")
        )
        deduped_df = checkpoint(
            earliest_df.select(*ITEM_KEY_COLUMNS, "first.poll_id", "first.polled_at")
        )
        seen_table.follow(output_table, lambda df: df.select(*ITEM_KEY_COLUMNS))
        output_table.write(
            deduped_df.join(
                seen_table.read_matching(deduped_df), ITEM_KEY_COLUMNS, "left_anti"
            ),
            label,
        )

    items_df = explode_items_with_id(pace.read(spark, data_dir, "polls"))
    pace.run(
        items_df.select(*ITEM_KEY_COLUMNS, "poll_id", "polled_at"),
        append_new_items,
        state_dir,
    )
    return output_table.read()


NEW_ITEMS_SQL = f"""
SELECT DISTINCT ON (account_id, feed, item_id) account_id, feed, item_id, poll_id, polled_at
FROM {sql.POLL_ITEMS} ANTI JOIN {sql.RECORDS} USING (account_id, feed, item_id)
WHERE item_id IS NOT NULL ORDER BY polled_at, poll_id"""


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``hourly_feed_health``, counting late polls in their event-time hour."""
    out_dir = resolve_output_dir(spark, out_dir)
    state_dir = get_state_dir(out_dir, "hourly_feed_health")
    # Only two rows per hour regardless of volume, so each batch writes a full snapshot.
    health_table = Snapshot(
        spark, table_path(out_dir, "hourly_feed_health"), _HOURLY_HEALTH_SCHEMA
    )

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        updates_df = compute_hourly_health(
            deduplicate_batch(batch_df, label, state_dir, "poll_id")
        )
        sum_exprs = [F.sum(name).alias(name) for name in _HOURLY_COUNTS]
        merged_df = (
            health_table.read()
            .unionByName(updates_df)
            .groupBy("feed", "hour_start")
            .agg(*sum_exprs, F.max("max_elapsed_ms").alias("max_elapsed_ms"))
        )
        health_table.write(merged_df, label)

    polls_df = with_outcome(pace.read(spark, data_dir, "polls"))
    columns = ["poll_id", "feed", "polled_at", "status", "elapsed_ms", "item_count"]
    pace.run(polls_df.select(*columns), merge_batch, state_dir)
    return health_table.read()


HOURLY_FEED_HEALTH_SQL = f"""
SELECT feed, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
    count(*) FILTER (status = 200) AS answered_200, count(*) FILTER (status = 401) AS unauthorized,
    count(*) FILTER (status IS NULL) AS no_reply, sum(len(items))::BIGINT AS items,
    max(elapsed_ms) AS max_elapsed_ms
FROM {sql.POLLS} GROUP BY ALL"""
