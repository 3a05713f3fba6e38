"""Operators for court cases, keyed by account and 20-digit case number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct, when

from docketflow.functions.columns import evaluate_once
from docketflow.functions.items import case_digits, case_number, folder_id, in_feed
from docketflow.functions.times import to_micros
from docketflow.operators.graphs import connected_components
from docketflow.operators.joins import join_covering_intervals, join_lookup
from docketflow.operators.records import parse_records
from docketflow.protocol import DISTRIBUTIONS, PUBLICATIONS
from docketflow.session import checkpoint

CASE = ["account_id", "case_digits"]

# Distinguishes folder node ids from case node ids, which contain only digits.
_FOLDER_NODE_PREFIX = "folder:"


def get_open_intervals(folders: DataFrame) -> DataFrame:
    """Return the intervals when each case's folders were open. ``value`` sorts by opening time."""
    return folders.select(
        "account_id",
        case_digits("case_number").alias("case_digits"),
        to_micros("opened_at").alias("start"),
        to_micros("closed_at").alias("end"),
        struct("opened_at", "folder_id").alias("value"),
    ).filter("case_digits IS NOT NULL")


def route_to_folders(records: DataFrame, folders: DataFrame) -> DataFrame:
    """Route each record to the newest folder for its case that was open at ``polled_at``."""
    points = _with_case_digits(records).select(
        "record_id", *CASE, to_micros("polled_at").alias("at")
    )
    outcome = (
        when(isnull("case_digits"), "no_number")
        .when(col("covering") == 0, "no_folder")
        .otherwise("routed")
    )
    return join_covering_intervals(
        points.distinct(), get_open_intervals(folders), CASE, "record_id"
    ).select(
        "record_id",
        "case_digits",
        col("covering").alias("candidates"),
        "value.folder_id",
        outcome.alias("outcome"),
    )


def summarize_case_activity(records: DataFrame) -> DataFrame:
    """Return each case's event counts by feed, assignment time and next publication time."""
    events = checkpoint(
        _with_case_digits(records)
        .filter("case_digits IS NOT NULL AND item_id IS NOT NULL")
        .groupBy(*CASE, "feed", "item_id")
        .agg(F.min("polled_at").alias("at"))
    )
    event_time = col("at")
    is_publication = in_feed(PUBLICATIONS)
    is_distribution = in_feed(DISTRIBUTIONS)
    is_subsequent_publication = is_publication & (event_time >= col("assigned_at"))
    assignments = events.groupBy(*CASE).agg(
        F.min(when(is_distribution, event_time)).alias("assigned_at")
    )
    return (
        join_lookup(events, assignments, CASE, "inner")
        .groupBy(*CASE)
        .agg(
            count_if(is_publication).alias("publications"),
            count_if(is_distribution).alias("distributions"),
            F.min("assigned_at").alias("assigned_at"),
            F.min(when(is_subsequent_publication, event_time)).alias(
                "next_publication_at"
            ),
            F.max(event_time).alias("last_event_at"),
        )
    )


def group_cases_by_shared_folders(records: DataFrame) -> DataFrame:
    """Group cases that share folders, directly or transitively.

    Each group is identified by its lowest case number. Multiple cases in a group suggest misfiling.
    """
    edges = (
        _with_case_digits(records)
        .withColumn("folder_id", folder_id())
        .filter("case_digits IS NOT NULL AND folder_id > 0")
        .selectExpr(
            "account_id",
            "case_digits AS a",
            f"concat('{_FOLDER_NODE_PREFIX}', folder_id) AS b",
        )
    )
    nodes = checkpoint(connected_components(edges, "account_id"))
    is_case = ~col("node").startswith(_FOLDER_NODE_PREFIX)
    groups = nodes.groupBy("account_id", "component").agg(
        F.min(when(is_case, col("node"))).alias("group_case"),
        count_if(is_case).alias("group_cases"),
        count_if(~is_case).alias("group_folders"),
    )
    return (
        join_lookup(nodes.filter(is_case), groups, ["account_id", "component"], "inner")
        .withColumnRenamed("node", "case_digits")
        .drop("component")
    )


def _with_case_digits(records: DataFrame) -> DataFrame:
    digits = evaluate_once(case_digits(case_number()))
    return parse_records(records).withColumn("case_digits", digits)
