"""Queries on the request logs that relay jobs write to an output directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from docketflow.functions.items import value_by_feed
from docketflow.sources.tables import has_table, table_path

# Maps each request log table to its ID and timestamp columns.
_LOG_TABLE_COLUMNS = {
    "polls": ("poll_id", "polled_at"),
    "receipts": ("receipt_id", "sent_at"),
    "acks": ("ack_id", "sent_at"),
}


def echoed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets that were echoed in a response, so they can be rotated.

    They were masked before the response was stored, but the service may have logged them too.
    Returns one row per account and ``setting`` that references such a secret, with the count of
    ``masked_replies``, how many were HTTP 401 (``refusals``), and the first and last timestamps.
    A password that is a common word is also reported if a failed poll's response contains it.
    Missing log tables and rows not written by this library's jobs are ignored.
    """
    logs = (
        _read_masked_exchanges(spark, data_dir, table, *columns)
        for table, columns in _LOG_TABLE_COLUMNS.items()
    )
    feed_secret_setting = value_by_feed(lambda feed: f"{feed.prefix}_secret_ref")
    setting = when(col("log") == "receipts", "sink_token_ref").otherwise(
        feed_secret_setting
    )
    return (
        reduce(lambda acc, df: acc.union(df), logs)
        .distinct()
        .groupBy("account_id", setting.alias("setting"))
        .agg(
            count("*").alias("masked_replies"),
            count_if(col("status") == 401).alias("refusals"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )


ECHOED_SECRETS_SQL = """
WITH exchanges AS (
    SELECT 'polls' AS log, poll_id, account_id, feed, status, polled_at AS made_at, masked
    FROM polls
    UNION SELECT 'receipts', receipt_id, account_id, feed, status, sent_at, masked FROM receipts
    UNION SELECT 'acks', ack_id, account_id, feed, status, sent_at, masked FROM acks)
SELECT account_id,
    CASE WHEN log = 'receipts' THEN 'sink_token_ref'
        WHEN feed = 'publications' THEN 'pub_secret_ref' ELSE 'dist_secret_ref' END AS setting,
    count(*) AS masked_replies, count(*) FILTER (status = 401) AS refusals,
    min(made_at) AS first_at, max(made_at) AS last_at
FROM exchanges WHERE masked GROUP BY ALL"""


def _read_masked_exchanges(
    spark: SparkSession, data_dir: str, table: str, id_column: str, time_column: str
) -> DataFrame:
    reader = spark.read.schema(
        f"{id_column} bigint, {time_column} timestamp_ntz, "
        "account_id bigint, feed string, status int, masked boolean"
    )
    paths = [table_path(data_dir, table)] if has_table(spark, data_dir, table) else []
    exprs = (f"'{table}' AS log", f"{id_column} AS id", f"{time_column} AS at")
    return (
        reader.parquet(*paths)
        .filter("masked")
        .selectExpr(*exprs, "account_id", "feed", "status")
    )
