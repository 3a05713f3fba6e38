"""Reports on receipts, the stored responses to the relay's POST requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    sha2,
    struct,
    to_date,
    try_divide,
    try_parse_json,
    when,
)

from docketflow.functions.columns import ColumnOrName, case_when, is_non_empty
from docketflow.functions.statuses import is_accepted, is_rejected, post_outcome
from docketflow.functions.variants import as_string, get_field
from docketflow.operators.joins import join_lookup

# An item's key in the case system, and the sort order of its delivery attempts.
DELIVERY_KEY_COLUMNS = ["account_id", "item_key"]
RECEIPT_ORDER = ["sent_at", "receipt_id"]


def deduplicate_receipts(receipts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select distinct ``receipt_id`` and ``columns``; no other columns are read or shuffled."""
    return receipts.select("receipt_id", *columns).distinct()


def filter_accepted_receipts(receipts: DataFrame) -> DataFrame:
    """Return the 2xx receipts with a non-null ``item_key``."""
    return receipts.filter(is_accepted() & isnotnull("item_key"))


def get_accepted_keys(receipts: DataFrame) -> DataFrame:
    """Return the distinct account and item key pairs that the case system has accepted."""
    return filter_accepted_receipts(receipts).select(*DELIVERY_KEY_COLUMNS).distinct()


def extract_error_message(body: ColumnOrName) -> Column:
    """Extract the ``Message`` field of a JSON error body; null for any other body."""
    return as_string(get_field(try_parse_json(body), "Message"))


def classify_receipts(receipts: DataFrame) -> DataFrame:
    """Return each distinct receipt with its ``outcome``: delivered, rejected or transport error."""
    columns = ["record_id", "account_id", "feed", "status"]
    return deduplicate_receipts(receipts, *columns).withColumn(
        "outcome", post_outcome()
    )


def summarize_relay(receipts: DataFrame) -> DataFrame:
    """Count posted records, deliveries, rejections and transport errors per feed."""
    return (
        deduplicate_receipts(receipts, "feed", "status")
        .groupBy("feed")
        .agg(count("*").alias("records"), *_outcome_counts())
    )


def delivery_rollup(receipts: DataFrame) -> DataFrame:
    """Roll up delivery metrics by account, feed and day; ``grain`` is the aggregation level."""
    day = to_date("sent_at").alias("sent_day")
    grain = lit(["day", "feed", "account", "total"])[bit_count(grouping_id())]
    rollup = (
        deduplicate_receipts(
            receipts, *DELIVERY_KEY_COLUMNS, "feed", day, "status", "request_bytes"
        )
        .rollup("account_id", "feed", "sent_day")
        .agg(
            count("*").alias("requests"),
            *_outcome_counts(),
            count_distinct(*DELIVERY_KEY_COLUMNS).alias("items"),
            F.sum("request_bytes").alias("request_bytes"),
            grain.alias("grain"),
        )
    )
    return rollup.select("grain", *rollup.columns[:-1])


def dead_letters(receipts: DataFrame) -> DataFrame:
    """Return the deduplicated rejected posts with their full response bodies."""
    columns = [
        "record_id",
        "account_id",
        "feed",
        "item_key",
        "sent_at",
        "status",
        "body",
    ]
    return deduplicate_receipts(receipts.filter(is_rejected()), *columns)


def get_latest_error(
    receipts: DataFrame, by: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Return the latest rejection per group, like an error log overwritten on each failure."""
    rejected = receipts.filter(is_rejected())
    sort_key = struct(*RECEIPT_ORDER)
    detail_columns = ["receipt_id", "run_id", "feed", "sent_at", "status", "body"]
    latest_error = max_by(
        struct(*(name for name in detail_columns if name not in by)), sort_key
    )
    overall_latest_id = rejected.select(max_by("receipt_id", sort_key)).scalar()
    return (
        rejected.groupBy(*by)
        .agg(latest_error.alias("last"))
        .filter("last IS NOT NULL")
        .select(*by, "last.*")
        .withColumn("is_overall_last", col("receipt_id") == overall_latest_id)
    )


def summarize_error_messages(receipts: DataFrame) -> DataFrame:
    """Count rejections and affected accounts by status and exact message, with their time range."""
    message = extract_error_message("body").alias("message")
    return (
        deduplicate_receipts(
            receipts.filter(is_rejected()), "account_id", "sent_at", "status", message
        )
        .groupBy("status", "message")
        .agg(
            count("*").alias("receipts"),
            count_distinct("account_id").alias("accounts"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
    )


def find_duplicate_deliveries(receipts: DataFrame) -> DataFrame:
    """Find items accepted more than once, with the bytes wasted on duplicate posts."""
    first_receipt = F.min(struct(*RECEIPT_ORDER, "request_bytes"))
    return (
        deduplicate_receipts(
            filter_accepted_receipts(receipts),
            *DELIVERY_KEY_COLUMNS,
            "run_id",
            "sent_at",
            "request_bytes",
        )
        .groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(
            count("*").alias("deliveries"),
            count_distinct("run_id").alias("runs"),
            first_receipt["receipt_id"].alias("first_receipt_id"),
            first_receipt["sent_at"].alias("first_at"),
            F.max("sent_at").alias("last_at"),
            (F.sum("request_bytes") - first_receipt["request_bytes"]).alias(
                "wasted_bytes"
            ),
        )
        .filter("deliveries > 1")
    )


def build_ledger_entries(receipts: DataFrame) -> DataFrame:
    """Map distinct receipts to single-attempt ledger entries for :func:`merge_ledger_entries`."""
    return receipts.withColumn(
        "accepted_at", when(is_accepted(), col("sent_at"))
    ).selectExpr(
        *DELIVERY_KEY_COLUMNS,
        "1L AS attempts",
        "sent_at AS first_sent_at",
        "accepted_at",
        "sent_at AS last_sent_at",
        "receipt_id AS last_receipt_id",
        "status AS last_status",
    )


def merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Merge entries, in any order, into one per item. ``accepted`` is a terminal state."""
    last_attempt = F.max(struct("last_sent_at", "last_receipt_id", "last_status"))
    state = case_when(
        [
            (isnotnull("accepted_at"), "accepted"),
            (is_rejected("last.last_status"), "rejected"),
        ],
        "unknown",
    )
    merged = entries.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        F.sum("attempts").alias("attempts"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.min("accepted_at").alias("accepted_at"),
        last_attempt.alias("last"),
    )
    return merged.select(*merged.columns[:-1], "last.*", state.alias("item_state"))


def find_frequent_cases(receipts: DataFrame, denominator: int = 1000) -> DataFrame:
    """Find case numbers that account for at least ``1 / denominator`` of posts, with exact counts."""
    counts = (
        deduplicate_receipts(
            receipts.filter(is_non_empty("case_number")), "case_number"
        )
        .groupBy("case_number")
        .agg(count("*").alias("posts"))
    )
    return counts.filter(
        col("posts") * denominator >= counts.select(F.sum("posts")).scalar()
    )


def sample_for_audit(receipts: DataFrame, size: int = 20) -> DataFrame:
    """Take a deterministic stratified sample of up to ``size`` receipts per feed and status.

    Weights sum to the total receipt count. Receipts are ranked by the SHA-256 of their id. Spark
    applies a rank limit of up to 1000 within each task before shuffling, so a large stratum is
    never shuffled in full to one task.
    """
    if not 1 <= size <= 1000:
        raise ValueError("size must be between 1 and 1000")
    strata = deduplicate_receipts(receipts, "feed", "status").withColumn(
        "stratum", struct("feed", "status")
    )
    stratum_window = Window.partitionBy("feed", "status").orderBy("digest")
    sampled = (
        strata.withColumn("digest", sha2(col("receipt_id").cast("string"), 256))
        .withColumn("sample_rank", row_number().over(stratum_window))
        .filter(col("sample_rank") <= size)
    )
    stratum_sizes = strata.groupBy("stratum").agg(count("*").alias("stratum_size"))
    weight = try_divide("stratum_size", least("stratum_size", lit(size)))
    return join_lookup(sampled, stratum_sizes, ["stratum"]).select(
        "receipt_id",
        "feed",
        "status",
        "sample_rank",
        "stratum_size",
        weight.alias("weight"),
    )


def _outcome_counts() -> list[Column]:
    rejected = is_rejected()
    return [
        count_if(~rejected).alias("delivered"),
        count_if(rejected).alias("rejected"),
        count_if(isnull("status")).alias("transport_errors"),
    ]
