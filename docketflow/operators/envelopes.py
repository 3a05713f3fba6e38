"""Parse feed responses: arrays of items, at the top level or nested under the feed's envelope key.

Spark parses each body natively, so a typical poll needs no Python parsing. Python splits an array
in only two cases: when Spark rejects the body, as it does for a single oversized value, so that one
bad item does not drop the others; and when a job needs an item's raw text, which Spark would
reformat.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from docketflow.functions.columns import evaluate_once, case_when, coalesce_zero
from docketflow.functions.items import item_id, extract_item_ids
from docketflow.functions.json_arrays import extract_array_elements
from docketflow.functions.statuses import fetch_failed
from docketflow.functions.variants import (
    array_length,
    as_array,
    is_object,
    json_type,
    parse_variant,
)

# Infers the JSON type of an item that exceeds the parser's limits from its first character.
_JSON_TYPE_BY_FIRST_CHAR = {"{": "object", "[": "array", '"': "string"}
# Distinguishes JSON that exceeds the parser's limits from an error page or an empty body.
_JSON_START_PATTERN = r'\A[ \t\r\n]*+[\[{"0-9-]'
# Response-level columns, dropped to avoid duplicating them on every item row.
_RESPONSE_COLUMNS = (
    "envelope_key",
    "elapsed_ms",
    "status",
    "headers",
    "body",
    "content",
    "error",
)


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate by ``poll_id``. This shuffles the bodies, so prefer pruning columns first."""
    return polls.dropDuplicates(["poll_id"])


def with_outcome(polls: DataFrame) -> DataFrame:
    """Add each poll's ``outcome`` and ``item_count``. Only an ``ok`` poll has items.

    The other outcomes are ``transport_error``, ``unauthorized``, ``http_error``, ``bad_json``,
    ``bad_shape`` (JSON without an array where one is expected) and ``empty``, which includes an
    object that lacks the envelope key.
    """
    return _with_outcome(_parse_envelopes(polls)).drop("root", "texts")


def is_failed_poll() -> Column:
    """Return whether ``outcome`` is a failure, meaning neither ``ok`` nor ``empty``."""
    return ~col("outcome").isin("ok", "empty")


def with_item_ids(polls: DataFrame) -> DataFrame:
    """Add ``ids``, each poll's integer item ids in feed order, or null if it has no item array."""
    fallback_ids = transform(_parse_item_texts(), lambda item: item_id(item))
    ids = array_compact(coalesce(_ids(), fallback_ids))
    return _parse_envelopes(polls).withColumn("ids", ids).drop("root", "texts")


def explode_items(polls: DataFrame) -> DataFrame:
    """Return one row per item with the poll columns, ``pos``, the variant ``item`` and ``item_id``.

    ``item`` is null if it cannot be parsed. Polls are not deduplicated, which saves a shuffle when
    the downstream step ignores duplicates.
    """
    return _explode_parsed_polls(_parse_envelopes(polls)).drop("item_json")


def explode_polls_outer(polls: DataFrame, all_texts: bool = True) -> DataFrame:
    """Like :func:`explode_items`, but retain failed polls so jobs can audit them in the same pass.

    Each item also has its raw text in ``item_json``. If ``all_texts`` is false, this is guaranteed
    only for items without an id. Each failed poll produces one row with a null ``pos`` and a
    ``failure`` struct holding the full poll and its outcome (see :func:`with_outcome`).
    """
    needs_raw_text = lit(True) if all_texts else exists(_ids(), isnull)
    classified_polls = _with_outcome(_parse_envelopes(polls, needs_raw_text))
    failure = when(is_failed_poll(), struct(*polls.columns, "outcome"))
    exploded_polls = _explode_parsed_polls(
        classified_polls.withColumn("failure", failure), posexplode_outer
    )
    return exploded_polls.filter("pos IS NOT NULL OR failure IS NOT NULL").drop(
        "outcome", "item_count"
    )


def filter_failed_polls(exploded_polls: DataFrame) -> DataFrame:
    """Return the failed polls from the output of :func:`explode_polls_outer`."""
    return exploded_polls.filter("failure IS NOT NULL").select("failure.*")


def filter_item_rows(exploded_polls: DataFrame) -> DataFrame:
    """Return the item rows from the output of :func:`explode_polls_outer`."""
    return exploded_polls.filter("pos IS NOT NULL").drop("failure")


def explode_items_with_id(polls: DataFrame) -> DataFrame:
    """Like :func:`explode_items`, but keep only items that have an integer id."""
    return explode_items(polls).filter("item_id IS NOT NULL")


def unwrap_envelope(polls: DataFrame) -> DataFrame:
    """Return one row per item of each distinct poll, with its JSON text, position and JSON type."""
    type_branches = [
        (col("item_json").startswith(char), type_name)
        for char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items()
    ]
    return _explode_parsed_polls(_parse_envelopes(deduplicate_polls(polls))).select(
        "poll_id",
        "pos",
        "run_id",
        "account_id",
        "feed",
        coalesce(json_type("item"), case_when(type_branches, "number")).alias(
            "item_type"
        ),
        "item_id",
        coalesce("item_json", to_json("item")).alias("item"),
    )


def classify_polls(polls: DataFrame) -> DataFrame:
    """Return one row per poll with its outcome, distinguishing failures from empty feeds."""
    columns = ["poll_id", "account_id", "feed", "outcome", "item_count"]
    return with_outcome(polls).select(*columns).distinct()


def count_feed_items(polls: DataFrame) -> DataFrame:
    """Count polls and items per run and feed. Empty and failed polls contribute zero items."""
    return (
        with_outcome(polls)
        .select("poll_id", "run_id", "feed", "item_count")
        .distinct()
        .groupBy("run_id", "feed")
        .agg(count("*").alias("polls"), F.sum("item_count").alias("items"))
    )


def _parse_envelopes(
    polls: DataFrame, needs_raw_text: Column | bool = False
) -> DataFrame:
    """Add the parsed ``root``, plus the raw item ``texts`` if requested or if parsing failed."""
    body = when(~fetch_failed(), col("body"))
    needs_python = when(isnull("root"), body.rlike(_JSON_START_PATTERN)).otherwise(
        needs_raw_text
    )
    texts = extract_array_elements(when(needs_python, body), col("envelope_key"))
    return polls.withColumn("root", parse_variant(body)).withColumn(
        "texts", evaluate_once(texts)
    )


def _with_outcome(parsed_polls: DataFrame) -> DataFrame:
    payload = try_variant_get("root", _envelope_path(), "variant")
    outcome = case_when(
        [
            (isnull("status"), "transport_error"),
            (col("status") == 401, "unauthorized"),
            (fetch_failed(), "http_error"),
            (isnull("root") & isnull("texts"), "bad_json"),
            (col("item_count") > 0, "ok"),
            (isnotnull("item_count") | (is_object("root") & isnull(payload)), "empty"),
        ],
        "bad_shape",
    )
    item_count = coalesce(
        array_length("root"),
        array_length("root", _envelope_path()),
        array_size("texts.elements"),
    )
    output_columns = {
        "outcome": outcome,
        "item_count": coalesce_zero("item_count").cast("bigint"),
    }
    return parsed_polls.withColumn("item_count", item_count).withColumns(output_columns)


def _explode_parsed_polls(
    parsed_polls: DataFrame, explode: Callable[[Column], Column] = posexplode
) -> DataFrame:
    # Zip before exploding to avoid copying all of a poll's texts onto every item row.
    texts = coalesce("texts.elements", array()).alias("item_json")
    exploded_item = explode(arrays_zip(_items_array().alias("item"), texts)).alias(
        "pos", "each"
    )
    return (
        parsed_polls.select("*", exploded_item)
        .select("*", "each.*")
        .withColumn("item_id", item_id())
        .drop("each", "root", "texts", *_RESPONSE_COLUMNS)
    )


def _envelope_path() -> Column:
    return concat(lit('$["'), "envelope_key", lit('"]'))


def _items_array() -> Column:
    return coalesce(
        as_array("root"), as_array("root", _envelope_path()), _parse_item_texts()
    )


def _parse_item_texts() -> Column:
    return transform("texts.elements", try_parse_json)


def _ids() -> Column:
    return coalesce(
        extract_item_ids("root"), extract_item_ids("root", _envelope_path())
    )
