"""Parsing, ordering and rate limiting of feed records, one per occurrence of an item in a poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    posexplode_outer,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from docketflow.functions import items
from docketflow.functions.times import SECOND, from_micros, millis_between, to_micros
from docketflow.functions.variants import as_map, is_object, json_type, parse_variant
from docketflow.operators.envelopes import (
    deduplicate_polls,
    filter_item_rows,
    explode_polls_outer,
)
from docketflow.operators.joins import join_lookup
from docketflow.operators.ordered import (
    order_groups,
    running_max,
    position,
    with_running_scans,
    total,
)
from docketflow.protocol import DISTRIBUTIONS, FEEDS, PUBLICATIONS
from docketflow.session import checkpoint

# An item's key, and the sort order of its occurrences.
ITEM_KEY_COLUMNS = ["account_id", "feed", "item_id"]
RECORD_ORDER = ["polled_at", "record_id"]

# Bounds a poll's first record id so that adding any item position cannot overflow.
_FIRST_RECORD_IDS = (1 << 63) - (1 << 31)


def record_id() -> Column:
    """Return a deterministic record id: a 63-bit hash of ``poll_id`` plus the item's ``pos``.

    Every job derives the same id without a table lookup, so receipts can be joined to records.
    """
    return pmod(xxhash64("poll_id"), lit(_FIRST_RECORD_IDS)) + col("pos")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``item`` into a variant, keep the raw JSON as ``item_json`` and add ``item_id``."""
    return (
        records.withColumnRenamed("item", "item_json")
        .withColumn("item", parse_variant("item_json"))
        .withColumn("item_id", items.item_id())
    )


def parse_records_with_id(records: DataFrame) -> DataFrame:
    """Apply :func:`parse_records` and keep only the records whose item has an integer id."""
    return parse_records(records).filter("item_id IS NOT NULL")


def polls_to_records(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and explode them into records, preserving each item's exact raw text."""
    return filter_item_rows(explode_polls_outer(deduplicate_polls(polls))).select(
        record_id().alias("record_id"),
        "run_id",
        "account_id",
        "feed",
        "pos",
        "polled_at",
        col("item_json").alias("item"),
        "poll_id",
    )


def number_polled_items(occurrences: DataFrame) -> DataFrame:
    """Add ``seq``, as in :func:`number_records`, to all the items of distinct polls.

    Only the per-poll item counts are sorted, never the items themselves.
    """
    poll_counts = occurrences.groupBy(
        "poll_id", "run_id", _feed_rank().alias("feed_rank")
    ).count()
    end_offsets = with_running_scans(
        poll_counts, ["run_id"], ["feed_rank", "poll_id"], end=total("count")
    )
    start_offsets = end_offsets.selectExpr("poll_id", "end - count + 1 AS seq")
    with_offsets = join_lookup(occurrences, start_offsets, ["poll_id"], "inner")
    return with_offsets.withColumn("seq", col("seq") + col("pos"))


def union_feeds(records: DataFrame) -> DataFrame:
    """Combine both feeds into one typed table, keeping every occurrence of an item.

    Columns specific to the other feed are null.
    """
    columns_by_feed = {
        PUBLICATIONS: items.extract_publication_fields(),
        DISTRIBUTIONS: items.extract_distribution_fields(),
    }
    return (
        parse_records(records)
        .select(
            "record_id",
            *ITEM_KEY_COLUMNS,
            items.case_number().alias("case_number"),
            items.folder_id().alias("folder_id"),
            *(
                when(items.in_feed(feed), value).alias(name)
                for feed, columns in columns_by_feed.items()
                for name, value in columns.items()
            ),
        )
        .distinct()
    )


def number_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, drop ``item`` and add ``seq``, the sequence number within the run.

    Publications come first, then distributions. Records are sent in parallel, so this column is
    what preserves the order of a run.
    """
    positions = records.select(
        "record_id", "run_id", "account_id", "feed", "pos"
    ).distinct()
    ranked = positions.withColumn("feed_rank", _feed_rank())
    numbered = with_running_scans(
        ranked, ["run_id"], ["feed_rank", "pos", "record_id"], seq=position()
    )
    return numbered.drop("feed_rank")


def plan_rate_limited_delivery(
    records: DataFrame, min_gap_micros: int = SECOND
) -> DataFrame:
    """Compute the earliest send times that keep each account's posts ordered and rate limited.

    The recurrence ``send[n] = max(arrival[n], send[n - 1] + gap)`` looks sequential, but unrolls to
    ``n * gap + max(arrival[k] - k * gap for k <= n)``, which is a running maximum.
    """
    order_by = ["polled_at", "run_id", "feed_rank", "pos", "record_id"]
    queue = (
        records.withColumn("feed_rank", _feed_rank())
        .select("account_id", *order_by)
        .distinct()
    )
    offset_micros = col("queue_no") * min_gap_micros
    send_at = from_micros(col("head_start") + offset_micros)
    return (
        order_groups(queue, ["account_id"], order_by)
        .scan(queue_no=position())
        .scan(head_start=running_max(to_micros("polled_at") - offset_micros))
        .rows()
        .select(
            "record_id",
            "account_id",
            "queue_no",
            send_at.alias("send_at"),
            millis_between("polled_at", send_at).alias("wait_ms"),
        )
    )


def profile_item_schema(records: DataFrame) -> DataFrame:
    """Profile each feed's item fields: JSON types, frequency, and first and last seen times."""
    fields = (
        parse_records(records.dropDuplicates(["record_id"]))
        .filter(is_object("item"))
        .select("feed", "polled_at", posexplode_outer(as_map("item")))
    )
    # Count each object once, via its first field or, if it is empty, its null-key row.
    profile = fields.groupBy(
        "feed", col("key").alias("member_name"), json_type("value").alias("json_type")
    ).agg(
        count("*").alias("records"),
        count_if(zeroifnull("pos") == 0).alias("objects"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
    )
    profile = checkpoint(profile)
    feed_totals = profile.groupBy("feed").agg(F.sum("objects").alias("of_feed"))
    return join_lookup(
        profile.filter("member_name IS NOT NULL"), feed_totals, ["feed"]
    ).select(
        "feed",
        "member_name",
        "json_type",
        "records",
        try_divide("records", "of_feed").alias("record_share"),
        "first_seen",
        "last_seen",
    )


def _feed_rank() -> Column:
    return items.value_by_feed(FEEDS.index)
