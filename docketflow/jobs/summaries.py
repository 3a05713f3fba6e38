"""Jobs that materialize and query summaries of the receipts."""

from pyspark.sql import DataFrame, SparkSession

from docketflow.functions.items import item_key
from docketflow.operators import receipts, sketches
from docketflow.operators.envelopes import explode_items_with_id
from docketflow.plans import sql
from docketflow.session import resolve_output_dir
from docketflow.sources.outputs import publish_snapshot
from docketflow.sources.tables import read_table, table_path


def delivery_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily delivery metrics per account and feed, with subtotals and a grand total."""
    report = receipts.delivery_rollup(read_table(spark, data_dir, "receipts"))
    return publish_snapshot(
        report, table_path(resolve_output_dir(spark, out_dir), "delivery_rollup")
    )


DELIVERY_ROLLUP_SQL = f"""
SELECT CASE WHEN account_id IS NULL THEN 'total' WHEN feed IS NULL THEN 'account'
        WHEN sent_day IS NULL THEN 'feed' ELSE 'day' END AS grain,
    account_id, feed, sent_day, count(*) AS requests,
    count(*) FILTER (status < 400) AS delivered, count(*) FILTER (status >= 400) AS rejected,
    count(*) FILTER (status IS NULL) AS transport_errors,
    count(DISTINCT item) AS items, sum(request_bytes)::BIGINT AS request_bytes
FROM (
    SELECT *, sent_at::DATE AS sent_day, account_id || ' ' || item_key AS item FROM {sql.RECEIPTS})
GROUP BY ROLLUP (account_id, feed, sent_day) HAVING count(*) > 0"""


def approx_distinct_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each feed's distinct cases per day, per week and overall from ``case_sketches``."""
    daily_sketches = sketches.build_daily_case_sketches(
        read_table(spark, data_dir, "receipts")
    )
    snapshot = publish_snapshot(
        daily_sketches, table_path(resolve_output_dir(spark, out_dir), "case_sketches")
    )
    return sketches.estimate_distinct_cases(snapshot)


def delivered_prefilter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the polled items against ``accepted_filter``, a Bloom filter of the accepted keys."""
    bloom_filter = sketches.build_accepted_key_filter(
        read_table(spark, data_dir, "receipts")
    )
    snapshot = publish_snapshot(
        bloom_filter, table_path(resolve_output_dir(spark, out_dir), "accepted_filter")
    )
    polled_items = explode_items_with_id(read_table(spark, data_dir, "polls"))
    keys = polled_items.select("account_id", item_key().alias("item_key")).distinct()
    return sketches.probe_accepted_keys(keys, snapshot)
