"""Streaming jobs over incoming receipts and acknowledgements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from docketflow.functions.items import id_from_key
from docketflow.functions.times import MINUTE, from_micros
from docketflow.operators.acks import (
    ACK_KEY_COLUMNS,
    get_accepted_posts,
    get_confirmed_keys,
    match_acks,
)
from docketflow.operators.joins import join_lookup
from docketflow.operators.receipts import (
    DELIVERY_KEY_COLUMNS,
    build_ledger_entries,
    merge_ledger_entries,
)
from docketflow.operators.traffic import merge_bursts, failures_to_bursts
from docketflow.plans import sql
from docketflow.session import resolve_output_dir
from docketflow.sources.outputs import (
    KeyedTable,
    AppendOnlyTable,
    Snapshot,
    get_state_dir,
)
from docketflow.sources.tables import table_path
from docketflow.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_batch,
    get_time_bounds,
)

_LEDGER_SCHEMA = """
    account_id bigint, item_key string, attempts bigint, first_sent_at timestamp_ntz,
    accepted_at timestamp_ntz, last_sent_at timestamp_ntz, last_receipt_id bigint, last_status int,
    item_state string, item_id bigint"""
_BURSTS_SCHEMA = """
    account_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, failures bigint,
    client_errors bigint, server_errors bigint, transport_errors bigint"""
_ACK_MATCHES_SCHEMA = (
    "receipt_id bigint, account_id bigint, feed string, ack_id bigint, delay_ms bigint"
)


def stream_delivery_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming receipts into ``delivery_ledger``, which tracks each item's delivery state."""
    out_dir = resolve_output_dir(spark, out_dir)
    state_dir = get_state_dir(out_dir, "delivery_ledger")
    path = table_path(out_dir, "delivery_ledger")
    derived_columns = {"item_id": id_from_key()}
    ledger_table = KeyedTable(
        spark, path, [*DELIVERY_KEY_COLUMNS, "item_id"], _LEDGER_SCHEMA
    )

    def upsert_batch(receipts: DataFrame, batch_label: str) -> None:
        new_entries = build_ledger_entries(
            deduplicate_batch(receipts, batch_label, state_dir, "receipt_id")
        )
        existing = ledger_table.read_matching(
            new_entries.withColumns(derived_columns)
        ).select(*new_entries.columns)
        ledger_table.write(
            merge_ledger_entries(existing.union(new_entries)).withColumns(
                derived_columns
            ),
            batch_label,
        )

    keyed_receipts = pace.read(spark, data_dir, "receipts").filter(
        "item_key IS NOT NULL"
    )
    pace.run(
        keyed_receipts.select("receipt_id", *DELIVERY_KEY_COLUMNS, "sent_at", "status"),
        upsert_batch,
        state_dir,
    )
    return ledger_table.read().drop("last_sent_at", "item_id")


DELIVERY_LEDGER_SQL = f"""
SELECT account_id, item_key, count(*) AS attempts, min(sent_at) AS first_sent_at,
    min(sent_at) FILTER ({sql.ACCEPTED}) AS accepted_at,
    last(receipt_id ORDER BY sent_at, receipt_id) AS last_receipt_id,
    last(status ORDER BY sent_at, receipt_id) AS last_status,
    CASE WHEN accepted_at IS NOT NULL THEN 'accepted' WHEN last_status >= 400 THEN 'rejected'
        ELSE 'unknown' END AS item_state
FROM {sql.RECEIPTS} WHERE item_key IS NOT NULL GROUP BY account_id, item_key"""


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 10,
) -> DataFrame:
    """Sessionize each account's failed posts into ``failure_bursts``; a late receipt can merge two bursts."""
    out_dir = resolve_output_dir(spark, out_dir)
    state_dir = get_state_dir(out_dir, "failure_bursts")
    # An account has at most one burst per gap interval regardless of traffic, so the table stays small.
    bursts_table = Snapshot(
        spark, table_path(out_dir, "failure_bursts"), _BURSTS_SCHEMA
    )

    def merge_batch(failures: DataFrame, batch_label: str) -> None:
        new_bursts = deduplicate_batch(
            failures, batch_label, state_dir, "receipt_id"
        ).drop("receipt_id")
        bursts_table.write(
            merge_bursts(bursts_table.read().unionByName(new_bursts), gap_minutes),
            batch_label,
        )

    pace.run(
        failures_to_bursts(pace.read(spark, data_dir, "receipts")),
        merge_batch,
        state_dir,
    )
    return bursts_table.read()


FAILURE_BURSTS_SQL = f"""
WITH failed AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY account_id ORDER BY sent_at)
        + INTERVAL 10 MINUTE AS after_gap
    FROM {sql.RECEIPTS} WHERE status IS NULL OR status >= 400)
SELECT account_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS failures,
    count(*) FILTER (status < 500) AS client_errors,
    count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status IS NULL) AS transport_errors
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY account_id ORDER BY sent_at) AS burst
    FROM failed)
GROUP BY account_id, burst"""


def stream_ack_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    within_minutes: int = 60,
) -> DataFrame:
    """Maintain ``ack_matches``, which pairs each accepted post with its first ack in the time window.

    A post is written immediately, even if unmatched, and updated when its ack arrives.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    state_dir = get_state_dir(out_dir, "ack_matches")
    matches_table = KeyedTable(
        spark, table_path(out_dir, "ack_matches"), ["receipt_id"], _ACK_MATCHES_SCHEMA
    )
    events = get_accepted_posts(pace.read(spark, data_dir, "receipts")).unionByName(
        get_confirmed_keys(pace.read(spark, data_dir, "acks")), allowMissingColumns=True
    )
    history_table = AppendOnlyTable(spark, f"{state_dir}/seen", events.schema)
    window_micros = within_minutes * MINUTE
    sent_at = col("sent_at")

    def update_matches(batch: DataFrame, batch_label: str) -> None:
        previous_labels = set(history_table.labels()) - {batch_label}
        candidates = history_table.write(batch.distinct(), batch_label)
        if previous_labels:
            # A batch only affects posts with matching keys, sent between one window before its start and its end.
            start_micros, end_micros = get_time_bounds(candidates, "sent_at")
            history = history_table.read(previous_labels).filter(
                sent_at.between(
                    from_micros(start_micros - window_micros),
                    from_micros(end_micros + window_micros),
                )
                & (isnull("receipt_id") | (sent_at <= from_micros(end_micros)))
            )
            matched = join_lookup(
                history,
                candidates.select(*ACK_KEY_COLUMNS).distinct(),
                ACK_KEY_COLUMNS,
                "left_semi",
            )
            candidates = candidates.unionByName(matched).distinct()
        posts = candidates.filter("receipt_id IS NOT NULL").drop("ack_id")
        matches_table.write(
            match_acks(posts, candidates.filter("ack_id IS NOT NULL"), window_micros),
            batch_label,
        )

    pace.run(events, update_matches, state_dir)
    return matches_table.read()


ACK_MATCHES_SQL = f"""
SELECT receipt_id, r.account_id, r.feed, first(ack_id ORDER BY n.sent_at, ack_id) AS ack_id,
    min(epoch_us(n.sent_at) - epoch_us(r.sent_at)) // 1000 AS delay_ms
FROM {sql.RECEIPTS} r LEFT JOIN {sql.CONFIRMED_KEYS} n
    ON r.account_id = n.account_id AND r.feed = n.feed
    AND if(r.feed = 'publications', item_key, case_number)
        = if(n.feed = 'publications', 'publications:' || ack_key, ack_key)
    AND n.sent_at BETWEEN r.sent_at AND r.sent_at + INTERVAL 1 HOUR
WHERE {sql.ACCEPTED} GROUP BY ALL"""
