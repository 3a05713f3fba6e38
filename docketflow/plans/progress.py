"""Queries on item delivery progress: served, accepted by the case system and acknowledged."""

from pyspark.sql import DataFrame, SparkSession

from docketflow.operators import acks, backlog
from docketflow.plans import sql
from docketflow.sources.tables import read_table, read_tables

_ITEM_TIMELINE_SQL = f"""(
    SELECT i.account_id, i.feed, i.item_key,
        min(polled_at) AS arrived_at, min(sent_at) AS accepted_at
    FROM {sql.RECORDS} i
    LEFT JOIN (SELECT * FROM receipts WHERE {sql.ACCEPTED}) USING (account_id, item_key)
    WHERE item_id IS NOT NULL GROUP BY ALL)"""


def pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the served records whose item the case system has never accepted."""
    return backlog.get_pending_records(
        *read_tables(spark, data_dir, "feed_records", "receipts")
    )


PENDING_RECORDS_SQL = f"""
SELECT record_id, run_id, account_id, feed, item_key, polled_at FROM {sql.RECORDS}
ANTI JOIN (SELECT * FROM receipts WHERE {sql.ACCEPTED}) USING (account_id, item_key)"""


def stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List interrupted runs and how many records each would send if resumed."""
    tables = read_tables(spark, data_dir, "feed_records", "receipts", "skipped_records")
    return backlog.find_stopped_runs(*tables)


STOPPED_RUNS_SQL = """
SELECT r.run_id, r.account_id, min(polled_at) AS started_at, max(sent_at) AS last_sent_at,
    count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (receipt_id IS NULL) AS unsent
FROM feed_records r LEFT JOIN receipts USING (record_id) GROUP BY ALL HAVING unsent > 0"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from item arrival to case system acceptance, by feed and week."""
    return backlog.compute_delivery_lag(
        *read_tables(spark, data_dir, "feed_records", "receipts")
    )


DELIVERY_LAG_SQL = f"""
WITH weeks AS (
    SELECT feed, date_trunc('week', arrived_at)::DATE AS week_start, count(*) AS items,
        coalesce(list_sort(list(greatest(epoch_us(accepted_at) - epoch_us(arrived_at), 0) // 1000)
            FILTER (accepted_at IS NOT NULL)), []) AS lags
    FROM {_ITEM_TIMELINE_SQL} GROUP BY ALL)
SELECT feed, week_start, items, len(lags) AS accepted,
    len([ms FOR ms IN lags IF ms <= 86400000]) AS within_day,
    lags[(len(lags) * 50 + 99) // 100] AS p50_ms, lags[(len(lags) * 95 + 99) // 100] AS p95_ms,
    lags[-1] AS max_ms
FROM weeks"""


def backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog size and the age of the oldest pending item."""
    return backlog.compute_daily_backlog(
        *read_tables(spark, data_dir, "feed_records", "receipts")
    )


BACKLOG_DAILY_SQL = f"""
WITH waits AS (
    SELECT account_id, feed, arrived_at::DATE AS came,
        if(accepted_at IS NULL, 'infinity'::DATE, greatest(accepted_at::DATE, came)) AS went
    FROM {_ITEM_TIMELINE_SQL}),
calendar AS (
    SELECT account_id, feed, unnest(generate_series(
        min(came), (SELECT max(polled_at)::DATE FROM feed_records), INTERVAL 1 DAY))::DATE
        AS report_day
    FROM waits GROUP BY account_id, feed)
SELECT account_id, feed, report_day, count(*) FILTER (came = report_day) AS arrived,
    count(*) FILTER (went = report_day) AS cleared,
    count(*) FILTER (came <= report_day AND went > report_day) AS backlog,
    (report_day - min(came) FILTER (came <= report_day AND went > report_day))::INT AS oldest_days
FROM calendar JOIN waits USING (account_id, feed) GROUP BY account_id, feed, report_day"""


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served, sent, accepted and acknowledged items per account and feed."""
    tables = read_tables(spark, data_dir, "feed_records", "receipts", "acks")
    return backlog.compute_delivery_funnel(*tables)


DELIVERY_FUNNEL_SQL = f"""
WITH named AS {sql.CONFIRMED_KEYS},
marked AS (
    SELECT r.account_id, r.feed, r.item_key, count(receipt_id) > 0 AS was_sent,
        count(*) FILTER ({sql.ACCEPTED}) > 0 AS was_accepted, count(ack_id) > 0 AS was_confirmed
    FROM {sql.RECORDS} r
    LEFT JOIN receipts p ON p.account_id = r.account_id AND p.item_key = r.item_key
    LEFT JOIN named n ON n.account_id = r.account_id AND n.feed = r.feed
        AND ack_key = if(r.feed = 'publications', item_id::VARCHAR, r.case_number)
    WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT account_id, feed, count(*) AS served, count(*) FILTER (was_sent) AS sent,
    count(*) FILTER (was_accepted) AS accepted, count(*) FILTER (was_confirmed) AS confirmed,
    count(*) FILTER (was_accepted AND was_confirmed) AS completed
FROM marked GROUP BY ALL"""


def nonempty_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to distributions with a non-empty case number, which an ack requires."""
    return acks.filter_nonempty_keys(read_table(spark, data_dir, "feed_records"))


NONEMPTY_KEYS_SQL = f"""
SELECT record_id, account_id, {sql.kind("served")} AS key_type,
    coalesce(case_number, {sql.integer("served")}::VARCHAR) AS case_number
FROM (SELECT *, item -> 'NumeroProcesso' AS served FROM {sql.RECORDS})
WHERE feed = 'distributions' AND {sql.truthy("served")}"""


def batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each publications poll's ids, in feed order, into batches within the ack limit."""
    return acks.batch_ids(read_table(spark, data_dir, "polls"))


BATCH_IDS_SQL = f"""
SELECT poll_id, batch_no, count(*)::INT AS id_count, list(item_id ORDER BY pos) AS ids
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY poll_id ORDER BY pos) - 1) // 50)::INT AS batch_no
    FROM {sql.POLL_ITEMS} WHERE feed = 'publications' AND item_id IS NOT NULL)
GROUP BY ALL"""


def premature_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys acknowledged to the provider before the case system had accepted them."""
    return acks.find_premature_acks(*read_tables(spark, data_dir, "acks", "receipts"))


PREMATURE_ACKS_SQL = f"""
SELECT n.account_id, n.feed, ack_key, min(n.sent_at) AS confirmed_at, min(r.sent_at) AS accepted_at,
    if(accepted_at IS NULL, 'never_accepted', 'accepted_later') AS verdict
FROM {sql.CONFIRMED_KEYS} n
LEFT JOIN (SELECT * FROM receipts WHERE {sql.ACCEPTED}) r
    ON r.account_id = n.account_id AND r.feed = n.feed
    AND if(r.feed = 'publications', item_key, case_number)
        = if(n.feed = 'publications', 'publications:' || ack_key, ack_key)
GROUP BY n.account_id, n.feed, ack_key HAVING accepted_at IS NULL OR accepted_at > confirmed_at"""


def served_after_ack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that the provider served again after a successful ack."""
    return acks.find_served_after_ack(
        *read_tables(spark, data_dir, "feed_records", "polls", "acks")
    )


SERVED_AFTER_ACK_SQL = f"""
WITH served AS (
    SELECT *, if(feed = 'publications', item_id::VARCHAR, case_number) AS ack_key,
        min(polled_at) OVER of_item AS first_served_at,
        max(polled_at) OVER of_item AS last_served_at
    FROM ({sql.RECORDS} UNION ALL BY NAME {sql.POLL_ITEMS}) WHERE item_id IS NOT NULL
    WINDOW of_item AS (PARTITION BY account_id, item_key))
SELECT DISTINCT ON (account_id, feed, item_id) account_id, feed, item_id, ack_key, first_served_at,
    sent_at AS confirmed_at, last_served_at
FROM served JOIN {sql.CONFIRMED_KEYS} USING (account_id, feed, ack_key)
WHERE sent_at >= polled_at AND sent_at < last_served_at ORDER BY sent_at DESC, ack_key DESC"""
