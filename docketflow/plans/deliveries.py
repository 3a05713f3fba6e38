"""Queries on the receipts of posts to the case system."""

from pyspark.sql import DataFrame, SparkSession

from docketflow.operators import documents, receipts, sketches, traffic
from docketflow.plans import sql
from docketflow.sources.tables import read_table, read_tables


def relay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, deliveries, rejections and transport errors per feed."""
    return receipts.summarize_relay(read_table(spark, data_dir, "receipts"))


RELAY_SUMMARY_SQL = f"""
SELECT feed, count(*) AS records,
    count(*) FILTER (status < 400) AS delivered, count(*) FILTER (status >= 400) AS rejected,
    count(*) FILTER (status IS NULL) AS transport_errors
FROM {sql.RECEIPTS} GROUP BY feed"""


def classify_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post as delivered, rejected or a transport error."""
    return receipts.classify_receipts(read_table(spark, data_dir, "receipts"))


CLASSIFY_RECEIPTS_SQL = f"""
SELECT receipt_id, record_id, account_id, feed, status, {sql.POST_OUTCOME} AS outcome
FROM {sql.RECEIPTS}"""


def latest_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest error response for each account."""
    return receipts.get_latest_error(read_table(spark, data_dir, "receipts"))


LATEST_ERROR_SQL = f"""
SELECT account_id, receipt_id, run_id, feed, sent_at, status, body,
    row_number() OVER (ORDER BY sent_at DESC, receipt_id DESC) = 1 AS is_overall_last
FROM {sql.RECEIPTS} WHERE status >= 400
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY sent_at DESC, receipt_id DESC) = 1"""


def error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by status and by the message in their error body."""
    return receipts.summarize_error_messages(read_table(spark, data_dir, "receipts"))


ERROR_MESSAGES_SQL = f"""
SELECT status, {sql.string("TRY_CAST(body AS JSON) -> 'Message'")} AS message,
    count(*) AS receipts, count(DISTINCT account_id) AS accounts,
    min(sent_at) AS first_at, max(sent_at) AS last_at
FROM {sql.RECEIPTS} WHERE status >= 400 GROUP BY ALL"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that the case system accepted more than once."""
    return receipts.find_duplicate_deliveries(read_table(spark, data_dir, "receipts"))


DUPLICATE_DELIVERIES_SQL = f"""
SELECT account_id, item_key, count(*) AS deliveries, count(DISTINCT run_id) AS runs,
    first(receipt_id ORDER BY sent_at, receipt_id) AS first_receipt_id,
    min(sent_at) AS first_at, max(sent_at) AS last_at,
    list_sum(list(request_bytes ORDER BY sent_at, receipt_id)[2:])::BIGINT AS wasted_bytes
FROM {sql.RECEIPTS} WHERE {sql.ACCEPTED} AND item_key IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""


def frequent_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the case numbers that account for at least 0.1% of all posts."""
    return receipts.find_frequent_cases(read_table(spark, data_dir, "receipts"))


FREQUENT_CASES_SQL = f"""
SELECT case_number, count(*) AS posts FROM {sql.RECEIPTS} WHERE case_number != ''
GROUP BY case_number QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of receipts, stratified by feed and status."""
    return receipts.sample_for_audit(read_table(spark, data_dir, "receipts"))


AUDIT_SAMPLE_SQL = f"""
SELECT receipt_id, feed, status,
    row_number() OVER (PARTITION BY feed, status ORDER BY sha256(receipt_id::VARCHAR))::INT
        AS sample_rank,
    count(*) OVER (PARTITION BY feed, status) AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM {sql.RECEIPTS} QUALIFY sample_rank <= 20"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of each account's case system."""
    return sketches.approx_latency_quantiles(read_table(spark, data_dir, "receipts"))


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retry success rates to help choose a retry policy."""
    return traffic.compute_retry_success_rate(read_table(spark, data_dir, "receipts"))


RETRY_YIELD_SQL = f"""
WITH attempts AS (
    SELECT status, row_number() OVER in_item AS attempt_no,
        lag(status) OVER in_item AS previous_status,
        count(*) FILTER ({sql.ACCEPTED})
            OVER (in_item ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS accepted_before
    FROM {sql.RECEIPTS} WHERE item_key IS NOT NULL
    WINDOW in_item AS (PARTITION BY account_id, item_key ORDER BY sent_at, receipt_id))
SELECT attempt_no, previous_status, count(*) AS retries,
    count(*) FILTER ({sql.ACCEPTED}) AS accepted, accepted / retries AS accepted_share
FROM attempts WHERE attempt_no >= 2 AND accepted_before = 0 GROUP BY attempt_no, previous_status"""


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a feed's failure rate spiked relative to the previous 24 hours."""
    return traffic.detect_failure_spikes(read_table(spark, data_dir, "receipts"))


FAILURE_SPIKES_SQL = f"""
WITH hourly AS (
    SELECT feed, date_trunc('hour', sent_at) AS hour_start, count(*) AS requests,
        count(*) FILTER (status IS NULL OR status >= 400) AS failures
    FROM {sql.RECEIPTS} GROUP BY ALL)
SELECT h.*, coalesce(sum(b.requests), 0)::BIGINT AS base_requests,
    coalesce(sum(b.failures), 0)::BIGINT AS base_failures,
    h.failures >= 5 AND base_requests > 0
        AND h.failures * base_requests > 3 * base_failures * h.requests AS is_spike
FROM hourly h LEFT JOIN hourly b ON b.feed = h.feed
    AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
GROUP BY h.feed, h.hour_start, h.requests, h.failures"""


def throttle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that the relay sent during each ``Retry-After`` interval."""
    return traffic.count_throttle_violations(read_table(spark, data_dir, "receipts"))


THROTTLE_VIOLATIONS_SQL = f"""
WITH waits AS (
    SELECT receipt_id, account_id, max(header.value::BIGINT) AS wait_seconds,
        sent_at + to_milliseconds(coalesce(elapsed_ms, 0)) AS replied_at
    FROM (SELECT *, unnest(map_entries(headers)) AS header FROM receipts)
    WHERE status IN (429, 503) AND lower(header.key) = 'retry-after'
        AND regexp_full_match(header.value, '[0-9]{{1,9}}')
    GROUP BY ALL)
SELECT w.*, count(p.receipt_id) AS posts_during_wait
FROM waits w LEFT JOIN {sql.RECEIPTS} p
    ON p.account_id = w.account_id AND p.receipt_id != w.receipt_id
    AND p.sent_at >= replied_at AND p.sent_at < replied_at + to_seconds(wait_seconds)
GROUP BY ALL"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of in-flight posts."""
    return traffic.compute_peak_concurrency(read_table(spark, data_dir, "receipts"))


PEAK_CONCURRENCY_SQL = f"""
WITH spans AS (
    SELECT receipt_id, sent_at, sent_at + to_milliseconds(elapsed_ms) AS ended_at
    FROM {sql.RECEIPTS} WHERE elapsed_ms > 0),
loads AS (
    SELECT a.receipt_id, a.sent_at, count(*) AS in_flight
    FROM spans a JOIN spans b ON b.sent_at <= a.sent_at AND a.sent_at < b.ended_at GROUP BY ALL)
SELECT sent_at::DATE AS sent_day, count(*) AS posts, max(in_flight) AS peak,
    first(sent_at ORDER BY in_flight DESC, sent_at) AS peak_at
FROM loads GROUP BY ALL"""


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile receipts against the documents stored in the case system."""
    tables = read_tables(spark, data_dir, "receipts", "case_documents")
    return documents.reconcile_documents(*tables)


RECONCILE_DOCUMENTS_SQL = f"""
WITH posted AS (
    SELECT account_id, item_key, count(*) FILTER ({sql.ACCEPTED}) AS stored,
        count(*) FILTER (status IS NULL) AS maybe
    FROM {sql.RECEIPTS} GROUP BY ALL),
held AS (SELECT account_id, item_key, count(*) AS found FROM case_documents GROUP BY ALL)
SELECT account_id, item_key, coalesce(stored, 0) AS accepted, coalesce(maybe, 0) AS unanswered,
    coalesce(found, 0) AS documents,
    CASE WHEN documents = accepted THEN 'matched' WHEN documents < accepted THEN 'missing'
        WHEN documents <= accepted + unanswered THEN 'stored_unanswered'
        ELSE 'unexplained' END AS verdict
FROM posted FULL JOIN held USING (account_id, item_key) WHERE item_key IS NOT NULL"""
