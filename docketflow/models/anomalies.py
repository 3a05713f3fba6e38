"""Anomaly scoring of polls against a baseline for each account and feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log1p,
    octet_length,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from docketflow.functions.statuses import fetch_failed
from docketflow.operators.envelopes import with_outcome
from docketflow.operators.joins import join_lookup
from docketflow.session import checkpoint
from docketflow.sources.tables import read_table

# Maps each signal name to the column it measures.
_SIGNALS = {
    "volume": "item_count",
    "body_size": "body_bytes",
    "response_time": "elapsed_ms",
}

# The range from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Lower bound on the deviation, so small changes in a near-constant feed are not flagged.
_MIN_DEVIATION = 0.5
# Smoothing prior: every baseline starts with one unreadable response in this many polls.
_UNREADABLE_PRIOR = 100


def detect_poll_anomalies(
    polls: DataFrame, threshold: float = 3.5, min_history: int = 20
) -> DataFrame:
    """Score each poll with robust z-scores against the baseline for its account and feed.

    Volume, body size and response time are compared on a log scale with the median and interdecile
    range of successful polls, which are robust to outliers. Unreadable responses, such as truncated
    ones, are scored by their rarity. Accounts with fewer than ``min_history`` polls fall back to
    the feed-wide baseline. ``score`` is the highest signal score and ``signal`` is its name.
    """
    signals = checkpoint(_extract_signals(polls))
    history = signals.filter("body_bytes IS NOT NULL")
    account_stats = history.groupBy("account_id", "feed").agg(
        _baseline_stats().alias("own")
    )
    feed_stats = history.groupBy("feed").agg(_baseline_stats().alias("common"))
    baseline = when(col("own.polls") >= min_history, col("own")).otherwise(
        col("common")
    )

    z_scores = {
        f"{name}_z": _robust_z_score(name, column) for name, column in _SIGNALS.items()
    }
    rarity = sqrt(
        (col("usual.polls") + _UNREADABLE_PRIOR) / (col("usual.unreadable") + 1)
    )
    scores = {name: F.abs(f"{name}_z") for name in _SIGNALS}
    scores["unreadable"] = when(_is_unreadable(), rarity)
    score_structs = [
        struct(s.alias("score"), lit(name).alias("signal"))
        for name, s in scores.items()
    ]
    return (
        join_lookup(
            join_lookup(signals, account_stats, ["account_id", "feed"]),
            feed_stats,
            ["feed"],
        )
        .withColumn("usual", baseline)
        .withColumns(z_scores)
        .withColumn("worst", greatest(*score_structs))
        .selectExpr(
            *signals.columns,
            *z_scores,
            "coalesce(worst.score, 0) AS score",
            "if(worst.score > 0, worst.signal, NULL) AS signal",
        )
        .withColumn("is_anomaly", col("score") >= threshold)
    )


def score_poll_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Score polls against their account's baseline to detect backfills and truncated responses."""
    return detect_poll_anomalies(read_table(spark, data_dir, "polls"), threshold)


def _extract_signals(polls: DataFrame) -> DataFrame:
    """Extract each poll's signals, using null where a failure makes a signal meaningless."""
    item_count = when(col("outcome").isin("ok", "empty"), col("item_count"))
    body_bytes = when(~fetch_failed(), zeroifnull(octet_length("body")))
    return (
        with_outcome(polls)
        .withColumns({"item_count": item_count, "body_bytes": body_bytes})
        .select(
            "poll_id", "account_id", "feed", "polled_at", "outcome", *_SIGNALS.values()
        )
        .distinct()
    )


def _log_scale(column: str) -> Column:
    return log1p(F.abs(column))


def _is_unreadable() -> Column:
    return col("outcome").isin("bad_json", "bad_shape")


def _baseline_stats() -> Column:
    deciles = [
        percentile_approx(_log_scale(column), [0.1, 0.5, 0.9], 1000).alias(name)
        for name, column in _SIGNALS.items()
    ]
    unreadable_count = count_if(_is_unreadable())
    return struct(
        count("*").alias("polls"), unreadable_count.alias("unreadable"), *deciles
    )


def _robust_z_score(name: str, column: str) -> Column:
    p10, median, p90 = (get(f"usual.{name}", n) for n in range(3))
    deviation = greatest((p90 - p10) / _INTERDECILE_RANGE_SIGMAS, lit(_MIN_DEVIATION))
    return (_log_scale(column) - median) / deviation
