"""Reconcile served items with accepted deliveries: pending records, lag, backlog and funnel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    to_date,
    when,
)

from docketflow.functions.columns import coalesce_false
from docketflow.functions.items import case_number, feed_from_key, item_key
from docketflow.functions.statuses import is_accepted
from docketflow.functions.times import DAY, MILLISECOND, millis_between, week_start
from docketflow.operators.acks import ACK_KEY_COLUMNS, ack_key, get_confirmed_keys
from docketflow.operators.joins import join_lookup
from docketflow.operators.ordered import with_running_scans, total
from docketflow.operators.receipts import (
    DELIVERY_KEY_COLUMNS,
    filter_accepted_receipts,
    get_accepted_keys,
)
from docketflow.operators.records import (
    RECORD_ORDER,
    parse_records_with_id,
    parse_records,
)
from docketflow.session import checkpoint

_ACCOUNT_FEED_COLUMNS = ["account_id", "feed"]
_LAG_PERCENTILES = (50, 95)


def get_pending_records(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return records whose item was never accepted. A record without a key is always pending."""
    columns = ["record_id", "run_id", "account_id", "feed", "item_key", "polled_at"]
    keyed_records = parse_records(records).withColumn("item_key", item_key())
    return (
        join_lookup(
            keyed_records,
            get_accepted_keys(receipts),
            DELIVERY_KEY_COLUMNS,
            "left_anti",
        )
        .select(*columns)
        .distinct()
    )


def get_backlog_records(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the latest record and first ``polled_at`` per :func:`get_undelivered_items` item."""
    record = struct("record_id", "run_id", "feed", col("item_json").alias("item"))
    latest = max_by(record, struct(*RECORD_ORDER)).alias("latest")
    items = get_undelivered_items(records, receipts, latest)
    return items.select("account_id", "polled_at", "latest.*")


def get_undelivered_items(
    records: DataFrame, receipts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each item that has an id and was never accepted, with its earliest ``polled_at``.

    ``extra_aggs`` are additional aggregations over each item's records.
    """
    keyed_records = parse_records_with_id(records).withColumn("item_key", item_key())
    return (
        join_lookup(
            keyed_records,
            get_accepted_keys(receipts),
            DELIVERY_KEY_COLUMNS,
            "left_anti",
        )
        .groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(F.min("polled_at").alias("polled_at"), *extra_aggs)
    )


def summarize_backlog_by_account(backlog: DataFrame) -> DataFrame:
    """Return the backlog row count and earliest ``polled_at`` for each account."""
    return backlog.groupBy("account_id").agg(
        F.count("*").alias("waiting_items"), F.min("polled_at").alias("waiting_since")
    )


def find_stopped_runs(
    records: DataFrame, receipts: DataFrame, skipped: DataFrame
) -> DataFrame:
    """Return progress metrics for runs with records that were neither attempted nor ``skipped``."""
    attempts = (
        receipts.unionByName(skipped, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(F.max("sent_at").alias("sent_at"), lit(True).alias("handled"))
    )
    return (
        records.dropDuplicates(["record_id"])
        .join(attempts, "record_id", "left")
        .groupBy("run_id", "account_id")
        .agg(
            F.min("polled_at").alias("started_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("records"),
            count_if(isnull("handled")).alias("unsent"),
        )
        .filter("unsent > 0")
    )


def build_item_timeline(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return ``arrived_at`` and ``accepted_at`` for each served item.

    ``accepted_at`` is null if the item was not accepted, and never precedes ``arrived_at``.
    """
    arrivals = (
        parse_records_with_id(records)
        .groupBy("account_id", item_key().alias("item_key"))
        .agg(F.min("polled_at").alias("arrived_at"))
    )
    accepted = (
        filter_accepted_receipts(receipts)
        .groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(F.min("sent_at").alias("sent_at"))
    )
    accepted_at = when(isnotnull("sent_at"), greatest("sent_at", "arrived_at"))
    return arrivals.join(accepted, DELIVERY_KEY_COLUMNS, "left").select(
        *DELIVERY_KEY_COLUMNS,
        feed_from_key().alias("feed"),
        "arrived_at",
        accepted_at.alias("accepted_at"),
    )


def compute_delivery_lag(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute arrival-to-acceptance lag, with exact percentiles, per feed and arrival week.

    Percentiles are derived from a cumulative count over the distinct lags, because the built-in
    exact percentile would hold a whole week's lags in one task.
    """
    group_keys = ["feed", "week_start"]
    lag_counts = checkpoint(
        build_item_timeline(records, receipts)
        .groupBy(
            "feed",
            week_start(to_date("arrived_at")).alias("week_start"),
            millis_between("arrived_at", "accepted_at").alias("lag"),
        )
        .count()
    )
    lag, count = col("lag"), col("count")
    accepted_count = when(isnotnull(lag), count).otherwise(0)
    totals = lag_counts.groupBy(*group_keys).agg(
        F.sum(count).alias("items"),
        F.sum(accepted_count).alias("accepted"),
        F.sum(when(lag <= DAY // MILLISECOND, count).otherwise(0)).alias("within_day"),
    )
    percentiles = [
        F.min(when(expr(f"at_or_below * 100 >= accepted * {p}"), lag)).alias(f"p{p}_ms")
        for p in _LAG_PERCENTILES
    ]
    cumulative_counts = with_running_scans(
        lag_counts, group_keys, ["lag"], at_or_below=total(accepted_count)
    )
    return (
        join_lookup(cumulative_counts, totals, group_keys)
        .groupBy(*totals.columns)
        .agg(*percentiles, F.max(lag).alias("max_ms"))
    )


def compute_daily_backlog(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute daily arrivals, clearances, backlog size and oldest item age per account and feed.

    Items are pre-aggregated by day, so each window partition has at most one row per day.
    """
    end_date_exclusive = records.select(
        date_add(to_date(F.max("polled_at")), 1)
    ).scalar()
    arrived_on = to_date("arrived_at")
    # Items cleared after the reporting period, or never, are assigned to the day after it ends.
    cleared_on = least(to_date("accepted_at"), end_date_exclusive)
    is_arrival = col("pos") == 0
    day_window = Window.partitionBy(*_ACCOUNT_FEED_COLUMNS).orderBy("day")
    prev_max_clear_date = F.max("clears_by").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    active_days = (
        build_item_timeline(records, receipts)
        .withColumn("cleared_on", cleared_on)
        .select("*", posexplode(array(arrived_on, "cleared_on")).alias("pos", "day"))
        .groupBy(*_ACCOUNT_FEED_COLUMNS, "day")
        .agg(
            count_if(is_arrival).alias("arrived"),
            count_if(~is_arrival).alias("cleared"),
            F.max(when(is_arrival, col("cleared_on"))).alias("clears_by"),
        )
        .withColumns(
            {
                "backlog": F.sum(col("arrived") - col("cleared")).over(day_window),
                "next_day": coalesce(lead("day").over(day_window), end_date_exclusive),
                # A day's arrivals can become the oldest only if they clear after all earlier ones.
                "outlasts": col("clears_by") > greatest(prev_max_clear_date, "day"),
            }
        )
        .withColumn(
            "elders",
            collect_list(when(col("outlasts"), struct("day", "clears_by"))).over(
                day_window
            ),
        )
    )
    oldest_cohort = array_min(
        F.filter("elders", lambda cohort: cohort["clears_by"] > col("day"))
    )
    return (
        active_days.filter("day < next_day")
        .withColumn("oldest", oldest_cohort["day"])
        .withColumn("report_day", explode(sequence("day", date_sub("next_day", 1))))
        .selectExpr(
            *_ACCOUNT_FEED_COLUMNS,
            "report_day",
            "if(report_day = day, arrived, 0) AS arrived",
            "if(report_day = day, cleared, 0) AS cleared",
            "backlog",
            "datediff(report_day, oldest) AS oldest_days",
        )
    )


def compute_delivery_funnel(
    records: DataFrame, receipts: DataFrame, acks: DataFrame
) -> DataFrame:
    """Count the distinct items served, sent, accepted and confirmed per account and feed."""
    item_keys = (
        parse_records_with_id(records)
        .withColumns({"item_key": item_key(), "case_number": case_number()})
        .select(*_ACCOUNT_FEED_COLUMNS, "item_key", ack_key().alias("ack_key"))
    )
    confirmed_keys = (
        get_confirmed_keys(acks)
        .select(*ACK_KEY_COLUMNS)
        .distinct()
        .withColumn("confirmed", lit(True))
    )
    served = (
        join_lookup(item_keys, confirmed_keys, ACK_KEY_COLUMNS)
        .groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(coalesce_false(F.max("confirmed")).alias("confirmed"))
    )
    sent = receipts.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        coalesce_false(F.max(is_accepted())).alias("accepted")
    )
    return (
        served.join(sent, DELIVERY_KEY_COLUMNS, "left")
        .groupBy("account_id", feed_from_key().alias("feed"))
        .agg(
            F.count("*").alias("served"),
            F.count("accepted").alias("sent"),
            count_if("accepted").alias("accepted"),
            count_if("confirmed").alias("confirmed"),
            count_if(col("accepted") & col("confirmed")).alias("completed"),
        )
    )
