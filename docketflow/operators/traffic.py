"""Relay traffic metrics: retries, failure spikes and bursts, throttling and concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    map_filter,
    map_values,
    min_by,
    negative,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from docketflow.functions.columns import coalesce_false, coalesce_zero
from docketflow.functions.statuses import is_accepted, post_failed
from docketflow.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_to,
    from_micros,
    to_micros,
)
from docketflow.operators.ordered import (
    position,
    previous_value,
    with_running_scans,
    total,
)
from docketflow.operators.receipts import (
    DELIVERY_KEY_COLUMNS,
    RECEIPT_ORDER,
    deduplicate_receipts,
)

_BURST_COUNT_COLUMNS = [
    "failures",
    "client_errors",
    "server_errors",
    "transport_errors",
]


def compute_retry_success_rate(receipts: DataFrame) -> DataFrame:
    """Compute the retry success rate of unaccepted items by attempt number and previous status."""
    keyed_receipts = receipts.filter("item_key IS NOT NULL")
    posts = deduplicate_receipts(
        keyed_receipts, *DELIVERY_KEY_COLUMNS, "sent_at", "status"
    )
    accepted_flag = coalesce_false(is_accepted()).cast("int")
    attempts = with_running_scans(
        posts,
        DELIVERY_KEY_COLUMNS,
        RECEIPT_ORDER,
        attempt_no=position(),
        previous_status=previous_value("status"),
        accepted_so_far=total(accepted_flag),
    )
    return (
        attempts.filter(
            (col("attempt_no") > 1) & (col("accepted_so_far") == accepted_flag)
        )
        .groupBy("attempt_no", "previous_status")
        .agg(count("*").alias("retries"), F.sum(accepted_flag).alias("accepted"))
        .withColumn("accepted_share", try_divide("accepted", "retries"))
    )


def detect_failure_spikes(
    receipts: DataFrame,
    baseline_hours: int = 24,
    factor: int = 3,
    min_failures: int = 5,
) -> DataFrame:
    """Flag hours in which a feed's failure rate exceeds ``factor`` times its trailing baseline."""
    hour = floor_to(to_micros("sent_at"), HOUR).alias("hour")
    hourly = (
        deduplicate_receipts(receipts, "feed", hour, "status")
        .groupBy("feed", "hour")
        .agg(count("*").alias("requests"), count_if(post_failed()).alias("failures"))
    )
    # Pre-aggregation limits the window to one row per hour, regardless of receipt volume.
    window = (
        Window.partitionBy("feed")
        .orderBy("hour")
        .rangeBetween(-baseline_hours * HOUR, -HOUR)
    )
    with_baseline = hourly.select(
        "feed",
        from_micros("hour").alias("hour_start"),
        "requests",
        "failures",
        coalesce_zero(F.sum("requests").over(window)).alias("base_requests"),
        coalesce_zero(F.sum("failures").over(window)).alias("base_failures"),
    )
    # Cross-multiply for an exact comparison. Use decimals, as the products can overflow 64 bits.
    observed = col("failures").cast("decimal(19)") * col("base_requests")
    expected = col("base_failures").cast("decimal(19)") * col("requests")
    is_spike = (col("failures") >= min_failures) & (observed > expected * factor)
    return with_baseline.withColumn("is_spike", is_spike)


def failures_to_bursts(receipts: DataFrame) -> DataFrame:
    """Convert each failed post to a single-failure burst for :func:`merge_bursts`."""
    return receipts.filter(post_failed()).selectExpr(
        "receipt_id",
        "account_id",
        "sent_at AS started_at",
        "sent_at AS ended_at",
        "1L AS failures",
        "if(status < 500, 1L, 0L) AS client_errors",
        "if(status >= 500, 1L, 0L) AS server_errors",
        "if(status IS NULL, 1L, 0L) AS transport_errors",
    )


def merge_bursts(bursts: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Merge each account's bursts that overlap or are at most ``gap_minutes`` apart.

    Bursts starting in the same gap-sized time bucket always merge, so they are pre-aggregated.
    This limits the window to one row per bucket, regardless of the account's failure count.
    """
    gap = gap_minutes * MINUTE
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in _BURST_COUNT_COLUMNS),
    ]
    start = to_micros("started_at")
    buckets = bursts.groupBy("account_id", floor_to(start, gap).alias("cell")).agg(
        *agg_exprs
    )
    window = Window.partitionBy("account_id").orderBy("cell")
    prev_end = F.max(to_micros("ended_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("after_gap", start - prev_end > gap)
        .withColumn("burst", count_if("after_gap").over(window))
        .groupBy("account_id", "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )


def count_throttle_violations(receipts: DataFrame) -> DataFrame:
    """For each response with a ``Retry-After`` in seconds, count the account's posts in the wait.

    Wait intervals overlap, so a range join with posts would be quadratic. Instead, add start and
    end events to the account's timeline and take the difference of their running post counts.
    """
    sent_micros = to_micros("sent_at")
    posts = deduplicate_receipts(
        receipts,
        "account_id",
        sent_micros.alias("sent"),
        (sent_micros + coalesce_zero("elapsed_ms").cast("bigint") * MILLISECOND).alias(
            "replied"
        ),
        _retry_after_seconds().alias("wait_seconds"),
    )
    # Boundary events sort before posts on ties, so they count only strictly earlier posts.
    wait_start, wait_end, post = 0, 1, 2
    event_kinds = when(isnull("wait_seconds"), lit([post])).otherwise(
        lit([wait_start, wait_end, post])
    )
    kind = col("kind")
    wait_until = col("replied") + col("wait_seconds") * SECOND
    events = posts.withColumn("kind", explode(event_kinds)).withColumn(
        "at", array("replied", wait_until, "sent")[kind]
    )
    is_post = (kind == post).cast("int")
    running_counts = with_running_scans(
        events, ["account_id"], ["at", "kind", "receipt_id"], before=total(is_post)
    )
    other_posts_before = col("before") - (col("sent") < col("at")).cast("int")
    signed_count = when(kind == wait_end, other_posts_before).otherwise(
        -other_posts_before
    )
    return (
        running_counts.filter(kind != post)
        .withColumn("replied_at", from_micros("replied"))
        .groupBy("receipt_id", "account_id", "wait_seconds", "replied_at")
        .agg(F.sum(signed_count).alias("posts_during_wait"))
    )


def compute_peak_concurrency(receipts: DataFrame) -> DataFrame:
    """Compute the daily peak number of in-flight posts and when it was first reached.

    Each post is exploded into every minute it overlaps, so the sweep line runs independently per
    minute and no task has to sort a whole day.
    """
    start, end = col("start"), col("end")
    intervals = deduplicate_receipts(
        receipts.filter("elapsed_ms > 0"),
        to_micros("sent_at").alias("start"),
        "elapsed_ms",
    ).withColumn("end", start + col("elapsed_ms").cast("bigint") * MILLISECOND)
    minutes = sequence(floor_to(start, MINUTE), end - 1, lit(MINUTE).cast("bigint"))
    is_start = col("at") == start
    events = (
        intervals.withColumn("minute", explode(minutes))
        .withColumn("at", explode(array(start, end)))
        .groupBy("minute", "at")
        .agg(
            F.sum(when(is_start, 1).otherwise(-1)).alias("change"),
            count_if(is_start & (start >= col("minute"))).alias("started"),
        )
    )
    return (
        with_running_scans(events, ["minute"], ["at"], in_flight=total("change"))
        .filter("started > 0")
        .groupBy(to_date(from_micros("at")).alias("sent_day"))
        .agg(
            F.sum("started").alias("posts"),
            F.max("in_flight").alias("peak"),
            from_micros(min_by("at", struct(negative("in_flight"), "at"))).alias(
                "peak_at"
            ),
        )
    )


def _retry_after_seconds() -> Column:
    """Return the largest whole-second ``Retry-After`` of a 429 or 503 response, otherwise null."""
    retry_after_headers = map_filter(
        "headers",
        lambda name, value: name.rlike(r"(?i)\Aretry-after\z")
        & value.rlike(r"\A[0-9]{1,9}\z"),
    )
    max_wait = array_max(map_values(retry_after_headers).cast("array<bigint>"))
    return when(col("status").isin(429, 503), max_wait)
