"""Outbox logic for the confirming relay: which items to post, skip or safely confirm."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, max_by, struct, when

from docketflow.functions.columns import case_when, is_non_empty, coalesce_false
from docketflow.functions.items import in_feed
from docketflow.functions.statuses import is_accepted
from docketflow.operators.acks import build_case_confirmations, build_id_confirmations
from docketflow.operators.documents import with_post_fields
from docketflow.operators.envelopes import explode_polls_outer
from docketflow.operators.joins import join_lookup
from docketflow.operators.receipts import DELIVERY_KEY_COLUMNS, get_accepted_keys
from docketflow.operators.records import ITEM_KEY_COLUMNS, record_id
from docketflow.protocol import DISTRIBUTIONS, PUBLICATIONS

# Schema of the relay's planned items, as returned by `get_first_occurrences`.
OUTBOX_SCHEMA = """
    account_id bigint, feed string, item_id bigint, item_key string, polled_at timestamp_ntz,
    poll_id bigint, pos int, record_id bigint, run_id bigint, case_number string, payload string,
    servings bigint, action string"""

_CASE_KEY_COLUMNS = ["account_id", "case_number"]


def servings(polls: DataFrame) -> DataFrame:
    """Apply :func:`~.envelopes.explode_polls_outer` and add the post fields and ``record_id``.

    Raw JSON is retained in ``item`` only for items without an id, so a poll whose items all have
    ids is parsed only once, by Spark.
    """
    raw_item = when(isnull("item_id"), col("item_json"))
    exploded = with_post_fields(explode_polls_outer(polls, all_texts=False))
    return exploded.withColumns({"record_id": record_id(), "item": raw_item}).drop(
        "item_json"
    )


def filter_unidentified_items(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences whose item has no id or cannot be parsed, with the raw item text."""
    return occurrences.filter("item_id IS NULL").select(
        "record_id", "poll_id", "pos", "account_id", "feed", "item"
    )


def get_first_occurrences(
    occurrences: DataFrame, delivered_keys: DataFrame
) -> DataFrame:
    """Deduplicate items to their first occurrence, with the occurrence count in ``servings``.

    ``action`` is ``skipped`` if the item's key is in ``delivered_keys``, otherwise ``sent``.
    ``delivered_keys`` must be distinct.
    """
    first = struct(
        "polled_at", "poll_id", "pos", "record_id", "run_id", "case_number", "payload"
    )
    return (
        occurrences.filter("item_id IS NOT NULL")
        .groupBy(*ITEM_KEY_COLUMNS, "item_key")
        .agg(F.min(first).alias("first"), count("*").alias("servings"))
        .join(
            delivered_keys.withColumn("action", lit("skipped")),
            DELIVERY_KEY_COLUMNS,
            "left",
        )
        .select(*ITEM_KEY_COLUMNS, "item_key", "first.*", "servings", "action")
        .fillna({"action": "sent"})
    )


def defer_unsendable(items: DataFrame) -> DataFrame:
    """Change ``action`` from ``sent`` to ``deferred`` where the account's ``can_run`` is false."""
    should_defer = (col("action") == "sent") & ~col("can_run")
    return items.withColumn(
        "action", when(should_defer, "deferred").otherwise(col("action"))
    )


def is_deferred() -> Column:
    """Return whether an item is deferred until its account has a URL and token."""
    return col("action") == "deferred"


def find_unposted_items(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find items that were never accepted and were not posted the last time they were planned.

    ``items`` may contain plans from multiple batches. Returns one row per item, with the
    ``record_id`` of its latest plan and the ``polled_at`` of its earliest.
    """
    plans = items.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        max_by("record_id", struct("polled_at", "poll_id", "pos")).alias("record_id"),
        F.min("polled_at").alias("polled_at"),
        bool_or(col("action") == "skipped").alias("delivered"),
    )
    unattempted = plans.filter("NOT delivered").join(receipts, "record_id", "left_anti")
    return unattempted.join(
        get_accepted_keys(receipts), DELIVERY_KEY_COLUMNS, "left_anti"
    ).drop("delivered")


def skipped_records(occurrences: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``record_id`` and skip ``reason`` of each occurrence that will not be posted."""
    first_occurrences = items.selectExpr(
        *DELIVERY_KEY_COLUMNS, "action", "record_id AS first_id"
    )
    reason = case_when(
        [
            (isnull("item_id"), "no_id"),
            (col("action") == "skipped", "delivered_before"),
            (col("record_id") != col("first_id"), "served_again"),
        ]
    )
    classified = join_lookup(
        occurrences, first_occurrences, DELIVERY_KEY_COLUMNS
    ).select("record_id", reason.alias("reason"))
    return classified.filter("reason IS NOT NULL")


def resolve_outcomes(
    items: DataFrame, receipts: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return each item's delivery outcome and whether it can be ``confirmed``.

    Confirming a case number acknowledges all of the case's distributions at once, so it is blocked
    until every item listed under that number in ``occurrences`` has been delivered.
    """
    is_delivered = (col("action") == "skipped") | coalesce_false(is_accepted())
    with_status = items.join(
        receipts.select(*DELIVERY_KEY_COLUMNS, "status"), DELIVERY_KEY_COLUMNS, "left"
    )
    undelivered_keys = with_status.filter(
        in_feed(DISTRIBUTIONS) & ~is_delivered
    ).select(*DELIVERY_KEY_COLUMNS)
    pending = join_lookup(
        occurrences.filter(in_feed(DISTRIBUTIONS)),
        undelivered_keys,
        DELIVERY_KEY_COLUMNS,
        "left_semi",
    )
    blocked_cases = pending.selectExpr(
        *_CASE_KEY_COLUMNS, "true AS held_back"
    ).distinct()
    can_confirm = when(in_feed(PUBLICATIONS), is_delivered).otherwise(
        is_non_empty("case_number") & isnull("held_back")
    )
    return join_lookup(with_status, blocked_cases, _CASE_KEY_COLUMNS).select(
        *ITEM_KEY_COLUMNS,
        "run_id",
        "case_number",
        "action",
        "status",
        can_confirm.alias("confirmed")
    )


def confirmations(outcomes: DataFrame) -> DataFrame:
    """Build the id-list and case-number confirmations for items that are safe to confirm."""
    confirmable = outcomes.filter("confirmed")
    id_lists = build_id_confirmations(
        confirmable.filter(in_feed(PUBLICATIONS)), ["item_id"]
    )
    cases = (
        confirmable.filter(in_feed(DISTRIBUTIONS))
        .groupBy(*_CASE_KEY_COLUMNS)
        .agg(F.max("run_id").alias("run_id"))
    )
    return id_lists.unionByName(
        build_case_confirmations(cases), allowMissingColumns=True
    )
