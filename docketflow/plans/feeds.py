"""Queries on the accounts and their polls."""

from pyspark.sql import DataFrame, SparkSession

from docketflow.operators import envelopes, polling, settings
from docketflow.plans import sql
from docketflow.protocol import REQUIRED_SETTINGS
from docketflow.sources.tables import read_table, read_tables


def missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts with missing required settings, and the names of those settings."""
    return settings.missing_required(read_table(spark, data_dir, "accounts"))


_MISSING_SETTINGS_SQL = ", ".join(
    f"if(coalesce({name}, '') = '', '{name}', NULL)" for name in REQUIRED_SETTINGS
)

MISSING_REQUIRED_SQL = f"""
SELECT account_id, concat_ws(', ', {_MISSING_SETTINGS_SQL}) AS missing,
    list_count([{_MISSING_SETTINGS_SQL}])::INT AS missing_count
FROM accounts WHERE missing_count > 0"""


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bare or wrapped feed responses into item rows, preserving order and duplicates."""
    return envelopes.unwrap_envelope(read_table(spark, data_dir, "polls"))


UNWRAP_ENVELOPE_SQL = f"""
SELECT poll_id, pos, run_id, account_id, feed, {sql.kind("item")} AS item_type, item_id,
    json_normalize(item)::VARCHAR AS item
FROM {sql.POLL_ITEMS}"""


def classify_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each poll as successful, empty or a specific type of failure."""
    return envelopes.classify_polls(read_table(spark, data_dir, "polls"))


CLASSIFY_POLLS_SQL = f"""
SELECT poll_id, account_id, feed,
    CASE WHEN status IS NULL THEN 'transport_error'
        WHEN status = 401 THEN 'unauthorized'
        WHEN status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN root IS NULL THEN 'bad_json'
        WHEN len(items) > 0 THEN 'ok'
        WHEN json_type(carried) = 'ARRAY' THEN 'empty'
        WHEN json_type(root) = 'OBJECT' AND carried IS NULL THEN 'empty'
        ELSE 'bad_shape' END AS outcome,
    len(items) AS item_count
FROM {sql.POLLS}"""


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items received per run and feed."""
    return envelopes.count_feed_items(read_table(spark, data_dir, "polls"))


FEED_COUNTS_SQL = f"""
SELECT run_id, feed, count(*) AS polls, sum(len(items))::BIGINT AS items
FROM {sql.POLLS} GROUP BY ALL"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the HTTP 200 response rate for each feed."""
    return polling.feed_health(read_table(spark, data_dir, "polls"))


FEED_HEALTH_SQL = f"""
SELECT feed, count(*) AS polls, count(*) FILTER (status = 200) AS answered_200,
    count(*) FILTER (status IS NULL) AS no_reply, answered_200 / count(*) AS share_200
FROM {sql.POLLS} GROUP BY feed"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether items are still arriving for each account and feed."""
    return polling.check_feed_freshness(
        *read_tables(spark, data_dir, "accounts", "polls")
    )


FEED_FRESHNESS_SQL = f"""
WITH activity AS (
    SELECT account_id, feed, max(polled_at) AS last_poll_at,
        last(status ORDER BY polled_at, poll_id) AS last_status,
        max(polled_at) FILTER (len(items) > 0) AS last_item_at
    FROM {sql.POLLS} GROUP BY ALL)
SELECT *,
    CASE WHEN last_poll_at IS NULL THEN 'never_polled'
        WHEN last_status = 401 THEN 'unauthorized'
        WHEN last_item_at IS NULL THEN 'silent'
        WHEN last_item_at < (SELECT max(polled_at) FROM polls) - INTERVAL 72 HOUR THEN 'silent'
        ELSE 'fresh' END AS feed_state
FROM (SELECT account_id, unnest(['publications', 'distributions']) AS feed FROM accounts)
LEFT JOIN activity USING (account_id, feed)"""


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed polls for each account and feed."""
    return polling.find_poll_outages(read_table(spark, data_dir, "polls"))


POLL_OUTAGES_SQL = f"""
WITH marked AS (
    SELECT *, lead(polled_at) OVER in_feed AS next_at,
        row_number() OVER in_feed - row_number() OVER alike AS stretch
    FROM (SELECT *, NOT coalesce({sql.FETCHED}, false) AS failed FROM {sql.POLLS})
    WINDOW in_feed AS (PARTITION BY account_id, feed ORDER BY polled_at, poll_id),
        alike AS (PARTITION BY account_id, feed, failed ORDER BY polled_at, poll_id))
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, account_id, feed,
    min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS failed_polls,
    count(*) FILTER (status = 401) AS unauthorized,
    last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM marked WHERE failed GROUP BY account_id, feed, stretch HAVING count(*) >= 2"""


def poll_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, repeated and dropped item IDs between consecutive polls."""
    return polling.compute_poll_churn(read_table(spark, data_dir, "polls"))


POLL_CHURN_SQL = f"""
WITH paired AS (
    SELECT poll_id, ids, lag(poll_id) OVER in_feed AS previous_poll_id,
        lag(ids, 1, []) OVER in_feed AS earlier
    FROM (
        SELECT account_id, feed, polled_at, poll_id, list(DISTINCT item_id) AS ids
        FROM {sql.POLL_ITEMS} WHERE item_id IS NOT NULL GROUP BY ALL)
    WINDOW in_feed AS (PARTITION BY account_id, feed ORDER BY polled_at, poll_id))
SELECT poll_id, previous_poll_id,
    len([id FOR id IN ids IF id NOT IN earlier]) AS new_ids,
    len([id FOR id IN ids IF id IN earlier]) AS repeated_ids,
    len([id FOR id IN earlier IF id NOT IN ids]) AS dropped_ids
FROM paired"""
