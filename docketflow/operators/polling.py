"""Feed monitoring based on stored polls: health, outages, freshness and churn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from docketflow.functions.columns import case_when, coalesce_zero
from docketflow.functions.statuses import fetch_failed
from docketflow.functions.times import HOUR, hour_start, to_micros
from docketflow.operators.envelopes import with_item_ids, with_outcome
from docketflow.operators.ordered import previous_value, with_running_scans, total
from docketflow.protocol import FEEDS

_ACCOUNT_FEED_COLUMNS = ["account_id", "feed"]
_POLL_ORDER = ["polled_at", "poll_id"]


def feed_health(polls: DataFrame) -> DataFrame:
    """Count total polls, polls with status exactly 200 and polls with no response, per feed."""
    return (
        polls.select("poll_id", "feed", "status")
        .distinct()
        .groupBy("feed")
        .agg(
            count("*").alias("polls"),
            count_if(col("status") == 200).alias("answered_200"),
            count_if(isnull("status")).alias("no_reply"),
        )
        .withColumn("share_200", try_divide("answered_200", "polls"))
    )


def compute_hourly_health(polls: DataFrame) -> DataFrame:
    """Aggregate health and volume per feed and hour, from distinct polls with an ``item_count``."""
    return polls.groupBy("feed", hour_start("polled_at").alias("hour_start")).agg(
        count("*").alias("polls"),
        count_if(col("status") == 200).alias("answered_200"),
        count_if(col("status") == 401).alias("unauthorized"),
        count_if(isnull("status")).alias("no_reply"),
        F.sum("item_count").alias("items"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


def expand_account_feeds(accounts: DataFrame) -> DataFrame:
    """Return one row per account and feed."""
    feed_names = lit([feed.name for feed in FEEDS])
    return accounts.select("account_id", explode(feed_names).alias("feed"))


def check_feed_freshness(
    accounts: DataFrame, polls: DataFrame, max_age_hours: int = 72
) -> DataFrame:
    """Classify each account's feeds as ``fresh``, ``silent``, ``unauthorized`` or ``never_polled``.

    A feed is ``silent`` if it returned no item within ``max_age_hours`` of the latest poll overall.
    """
    activity = (
        with_outcome(polls)
        .groupBy(*_ACCOUNT_FEED_COLUMNS)
        .agg(
            F.max("polled_at").alias("last_poll_at"),
            max_by("status", struct(*_POLL_ORDER)).alias("last_status"),
            F.max(when(col("item_count") > 0, col("polled_at"))).alias("last_item_at"),
        )
    )
    as_of = polls.select(F.max("polled_at")).scalar()
    state = case_when(
        [
            (isnull("last_poll_at"), "never_polled"),
            (col("last_status") == 401, "unauthorized"),
            (
                to_micros(as_of) - to_micros("last_item_at") <= max_age_hours * HOUR,
                "fresh",
            ),
        ],
        "silent",
    )
    account_feeds = expand_account_feeds(accounts).join(
        activity, _ACCOUNT_FEED_COLUMNS, "left"
    )
    return account_feeds.withColumn("feed_state", state)


def find_poll_outages(polls: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed polls per account and feed."""
    poll_statuses = polls.select(
        *_ACCOUNT_FEED_COLUMNS, *_POLL_ORDER, "status"
    ).distinct()
    is_failure = fetch_failed()
    success_flag = (~is_failure).cast("int")
    failed_at = when(is_failure, col("polled_at"))
    # Gaps and islands: a streak's failures and its recovery poll have the same prior success count.
    return (
        with_running_scans(
            poll_statuses,
            _ACCOUNT_FEED_COLUMNS,
            _POLL_ORDER,
            successes=total(success_flag),
        )
        .groupBy(
            *_ACCOUNT_FEED_COLUMNS, (col("successes") - success_flag).alias("stretch")
        )
        .agg(
            min_by("poll_id", struct(*_POLL_ORDER)).alias("first_poll_id"),
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("last_failed_at"),
            count(failed_at).alias("failed_polls"),
            count_if(col("status") == 401).alias("unauthorized"),
            F.max(when(~is_failure, col("polled_at"))).alias("recovered_at"),
        )
        .filter(col("failed_polls") >= min_failures)
        .select(
            "first_poll_id",
            *_ACCOUNT_FEED_COLUMNS,
            "started_at",
            "last_failed_at",
            "failed_polls",
            "unauthorized",
            "recovered_at",
        )
    )


def compute_poll_churn(polls: DataFrame) -> DataFrame:
    """Count the new, repeated and dropped ids in each poll relative to the feed's previous poll.

    Polls with no ids are skipped, so a failure is not mistaken for a dropped backlog.
    """
    id_sets = (
        with_item_ids(polls)
        .select(
            *_ACCOUNT_FEED_COLUMNS, *_POLL_ORDER, array_distinct("ids").alias("ids")
        )
        .filter("array_size(ids) > 0")
        .distinct()
    )
    with_previous = with_running_scans(
        id_sets,
        _ACCOUNT_FEED_COLUMNS,
        _POLL_ORDER,
        previous_poll_id=previous_value("poll_id"),
        previous_ids=previous_value("ids"),
    )
    repeated_count = coalesce_zero(
        array_size(array_intersect("ids", "previous_ids"))
    ).cast("bigint")
    return with_previous.select(
        "poll_id",
        "previous_poll_id",
        (array_size("ids") - repeated_count).alias("new_ids"),
        repeated_count.alias("repeated_ids"),
        (coalesce_zero(array_size("previous_ids")) - repeated_count).alias(
            "dropped_ids"
        ),
    )
