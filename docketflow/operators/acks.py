"""Building and reconciling the confirmations (acks) sent to the provider.

Publications are confirmed by lists of ids, distributions by case number. ``ack_key`` holds either
the id as a decimal string or the exact case number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    negative,
    nullif,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from docketflow.functions.columns import is_non_empty, coalesce_false
from docketflow.functions.items import (
    case_number,
    extract_case_number_variant,
    in_feed,
    item_key,
    to_payload,
)
from docketflow.functions.statuses import is_accepted
from docketflow.functions.times import millis_between, to_micros, integer_divide
from docketflow.functions.variants import (
    as_array,
    as_integer,
    as_string,
    is_truthy,
    json_type,
    parse_variant,
)
from docketflow.operators.envelopes import explode_items_with_id, with_item_ids
from docketflow.operators.joins import join_as_of, join_lookup
from docketflow.operators.ordered import position, with_running_scans
from docketflow.operators.receipts import RECEIPT_ORDER, deduplicate_receipts
from docketflow.operators.records import (
    ITEM_KEY_COLUMNS,
    parse_records_with_id,
    parse_records,
)
from docketflow.protocol import DISTRIBUTIONS, MAX_IDS_PER_ACK, PUBLICATIONS
from docketflow.session import checkpoint

ACK_KEY_COLUMNS = ["account_id", "feed", "ack_key"]


def ack_key() -> Column:
    """Derive a row's confirmation key from ``feed``, ``item_key`` and ``case_number``."""
    number = nullif(col("case_number"), lit(""))
    return when(in_feed(PUBLICATIONS), _publication_id()).otherwise(number)


def get_confirmed_keys(acks: DataFrame) -> DataFrame:
    """Explode successful confirmations into one row per key, skipping unparseable payloads."""
    ids = transform(
        as_array("payload", "$.Ids"), lambda x: as_integer(x).cast("string")
    )
    case_numbers = array(as_string(extract_case_number_variant("payload")))
    return (
        acks.filter(is_accepted())
        .withColumn("payload", parse_variant("payload"))
        .withColumn(
            "ack_key", explode(when(in_feed(PUBLICATIONS), ids).otherwise(case_numbers))
        )
        .filter("ack_key != ''")
        .select("ack_id", *ACK_KEY_COLUMNS, "sent_at")
    )


def get_accepted_posts(receipts: DataFrame) -> DataFrame:
    """Return the 2xx receipts with their ``ack_key``, which is null if none can be derived."""
    return (
        receipts.filter(is_accepted())
        .withColumn("ack_key", ack_key())
        .select("receipt_id", *ACK_KEY_COLUMNS, "sent_at")
    )


def filter_nonempty_keys(records: DataFrame) -> DataFrame:
    """Return distributions with a non-empty case number, as only these can be confirmed.

    Null, false, zero and an empty string, array or object are empty; ``" "`` and ``"0"`` are not.
    """
    key = extract_case_number_variant()
    return (
        parse_records(records.filter(in_feed(DISTRIBUTIONS)))
        .filter(is_truthy(key))
        .select(
            "record_id",
            "account_id",
            json_type(key).alias("key_type"),
            coalesce(as_string(key), as_integer(key).cast("string")).alias(
                "case_number"
            ),
        )
        .distinct()
    )


def batch_ids(polls: DataFrame, max_ids: int = MAX_IDS_PER_ACK) -> DataFrame:
    """Split each publications poll's ids into batches of at most ``max_ids``, in feed order."""
    id_lists = (
        with_item_ids(polls.filter(in_feed(PUBLICATIONS)))
        .select("poll_id", "ids")
        .distinct()
    )
    starts = sequence(lit(1), nullif(array_size("ids"), lit(0)), lit(max_ids))
    return (
        id_lists.select("*", posexplode(starts).alias("batch_no", "start"))
        .withColumn("ids", F.slice("ids", col("start"), max_ids))
        .select("poll_id", "batch_no", array_size("ids").alias("id_count"), "ids")
    )


def find_unconfirmed_ids(receipts: DataFrame, acks: DataFrame) -> DataFrame:
    """Return accepted but unconfirmed publications, each with its first 2xx receipt."""
    join_keys = ["account_id", "ack_key"]
    confirmed = (
        get_confirmed_keys(acks.filter(in_feed(PUBLICATIONS)))
        .select(*join_keys)
        .distinct()
    )
    return (
        receipts.filter(is_accepted())
        .withColumn("ack_key", _publication_id())
        .filter("ack_key = string(try_cast(ack_key AS bigint))")
        .groupBy(*join_keys)
        .agg(F.min(struct(*RECEIPT_ORDER, "run_id")).alias("first"))
        .join(confirmed, join_keys, "left_anti")
        .selectExpr("account_id", "try_cast(ack_key AS bigint) AS item_id", "first.*")
    )


def find_unconfirmed_cases(receipts: DataFrame, acks: DataFrame) -> DataFrame:
    """Return cases with all distributions accepted and no confirmation since the last post.

    Confirming a case number covers every item of the case, so one unaccepted item blocks it.
    """
    keys = ["account_id", "case_number"]
    posts = receipts.filter(in_feed(DISTRIBUTIONS) & is_non_empty("case_number"))
    accepted = coalesce_false(is_accepted())
    # Posts with a null item key may be different items, so all of them must have been accepted.
    item_accepted = when(isnull("item_key"), bool_and(accepted)).otherwise(
        bool_or(accepted)
    )
    accepted_cases = (
        deduplicate_receipts(posts, *keys, "item_key", "run_id", "sent_at", "status")
        .groupBy(*keys, "item_key")
        .agg(
            item_accepted.alias("settled"),
            count("*").alias("receipts"),
            F.max("sent_at").alias("last_sent_at"),
            F.max("run_id").alias("run_id"),
        )
        .groupBy(*keys)
        .agg(
            bool_and("settled").alias("settled"),
            F.sum("receipts").alias("receipts"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.max("run_id").alias("run_id"),
        )
        .filter("settled")
    )
    confirmed = (
        get_confirmed_keys(acks.filter(in_feed(DISTRIBUTIONS)))
        .groupBy("account_id", col("ack_key").alias("case_number"))
        .agg(F.max("sent_at").alias("confirmed_at"))
    )
    return (
        accepted_cases.join(confirmed, keys, "left")
        .filter("confirmed_at IS NULL OR confirmed_at < last_sent_at")
        .drop("settled", "confirmed_at")
    )


def build_id_confirmations(
    publications: DataFrame, order_by: Sequence[str], max_ids: int = MAX_IDS_PER_ACK
) -> DataFrame:
    """Confirmations for distinct publications: per account, their ids in lists of ``max_ids``."""
    numbered = with_running_scans(
        publications, ["account_id"], order_by, place=position()
    )
    ids = sort_array(collect_list(struct("place", "item_id")))["item_id"]
    batch_no = integer_divide(col("place") - 1, max_ids).alias("batch_no")
    return numbered.groupBy("account_id", batch_no).agg(
        lit(PUBLICATIONS.name).alias("feed"),
        F.max("run_id").alias("run_id"),
        count("*").cast("int").alias("id_count"),
        to_payload(struct(ids.alias("Ids"))).alias("payload"),
    )


def build_case_confirmations(cases: DataFrame) -> DataFrame:
    """Build one confirmation per case. The input must already be deduplicated."""
    payload = to_payload(struct(col("case_number").alias("NumeroProcesso")))
    return cases.withColumns({"feed": lit(DISTRIBUTIONS.name), "payload": payload})


def find_premature_acks(acks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return keys confirmed before the case system accepted them, indicating possible data loss."""
    confirmed = (
        get_confirmed_keys(acks)
        .groupBy(*ACK_KEY_COLUMNS)
        .agg(F.min("sent_at").alias("confirmed_at"))
    )
    accepted = (
        get_accepted_posts(receipts)
        .groupBy(*ACK_KEY_COLUMNS)
        .agg(F.min("sent_at").alias("accepted_at"))
    )
    verdict = when(isnull("accepted_at"), "never_accepted").otherwise("accepted_later")
    return (
        confirmed.join(accepted, ACK_KEY_COLUMNS, "left")
        .filter("accepted_at IS NULL OR accepted_at > confirmed_at")
        .withColumn("verdict", verdict)
    )


def find_served_after_ack(
    records: DataFrame, polls: DataFrame, acks: DataFrame
) -> DataFrame:
    """Return items that the provider redelivered after a successful confirmation.

    Deliveries come from both records and polls. A confirmation covers an item if it lists a key
    under which the item had already been delivered, even if its case number was corrected later.
    ``ack_key`` and ``confirmed_at`` come from the latest such confirmation before the item's last
    delivery.
    """
    columns = [
        *ITEM_KEY_COLUMNS,
        "polled_at",
        item_key().alias("item_key"),
        case_number().alias("case_number"),
    ]
    deliveries = parse_records_with_id(records).select(columns)
    key_spans = checkpoint(
        deliveries.unionByName(explode_items_with_id(polls).select(columns))
        .groupBy(*ITEM_KEY_COLUMNS, ack_key().alias("ack_key"))
        .agg(F.min("polled_at").alias("since"), F.max("polled_at").alias("until"))
    )
    item_spans = key_spans.groupBy(*ITEM_KEY_COLUMNS).agg(
        F.min("since").alias("first_served_at"), F.max("until").alias("last_served_at")
    )
    redelivered = join_lookup(
        key_spans,
        item_spans.filter("last_served_at > first_served_at"),
        ITEM_KEY_COLUMNS,
        "inner",
    )
    candidates = redelivered.withColumn("at", to_micros("last_served_at") - 1)
    time_columns = {"at": to_micros("sent_at"), "confirmed_at": col("sent_at")}
    confirmations = (
        get_confirmed_keys(acks).drop("ack_id").distinct().withColumns(time_columns)
    )
    return (
        join_as_of(
            candidates, confirmations, ACK_KEY_COLUMNS, "at", "item_id", "confirmed_at"
        )
        .filter("confirmed_at >= since")
        .groupBy(*item_spans.columns)
        .agg(F.max(struct("confirmed_at", "ack_key")).alias("last"))
        .select(
            *ITEM_KEY_COLUMNS,
            "last.ack_key",
            "first_served_at",
            "last.confirmed_at",
            "last_served_at",
        )
    )


def match_acks(
    posts: DataFrame, confirmations: DataFrame, within_micros: int
) -> DataFrame:
    """Match each post to the next confirmation of its key, at most ``within_micros`` later.

    The inputs are deduplicated results of :func:`get_accepted_posts` and
    :func:`get_confirmed_keys`.
    """
    # Negating the timestamps turns "first at or after" into an as-of join.
    negated_time = negative(to_micros("sent_at"))
    unique_acks = confirmations.groupBy(*ACK_KEY_COLUMNS, "sent_at").agg(
        F.min("ack_id").alias("ack_id")
    )
    ack_events = unique_acks.withColumns(
        {"at": negated_time, "ack": struct("sent_at", "ack_id")}
    )
    matched = join_as_of(
        posts.withColumn("at", negated_time),
        ack_events,
        ACK_KEY_COLUMNS,
        "at",
        "receipt_id",
        "ack",
    )
    within_limit = to_micros("ack.sent_at") - to_micros("sent_at") <= within_micros
    return matched.select(
        "receipt_id",
        "account_id",
        "feed",
        when(within_limit, col("ack.ack_id")).alias("ack_id"),
        when(within_limit, millis_between("sent_at", "ack.sent_at")).alias("delay_ms"),
    )


def _publication_id() -> Column:
    """What follows ``publications:`` in ``item_key``; null for any other key."""
    key = col("item_key")
    prefix = f"{PUBLICATIONS.name}:"
    return when(key.startswith(prefix), substr(key, lit(len(prefix) + 1)))
