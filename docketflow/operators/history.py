"""Track the current state and version history of items served by the provider."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from docketflow.functions.columns import case_when
from docketflow.functions.items import case_number, item_text
from docketflow.operators.envelopes import deduplicate_polls, explode_items_with_id
from docketflow.operators.ordered import order_groups, previous_value, total
from docketflow.operators.records import (
    ITEM_KEY_COLUMNS,
    RECORD_ORDER,
    parse_records_with_id,
)


def records_to_item_states(records: DataFrame) -> DataFrame:
    """Build one mergeable state per distinct stored record; see :func:`merge_item_states`."""
    observations = parse_records_with_id(records.dropDuplicates(["record_id"]))
    return _build_item_states(observations, col("record_id"), polled=False)


def polls_to_item_states(polls: DataFrame) -> DataFrame:
    """Build one mergeable state per item of each distinct poll; see :func:`merge_item_states`."""
    return _build_item_states(
        explode_items_with_id(deduplicate_polls(polls)), col("poll_id"), polled=True
    )


def merge_item_states(states: DataFrame) -> DataFrame:
    """Aggregate states into one per item. The output is also a state, so merges can be chained.

    ``latest`` is ordered by event time first, so late-arriving data never overwrites newer data.
    """
    return states.groupBy(*ITEM_KEY_COLUMNS).agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("servings").alias("servings"),
        F.max("in_history").alias("in_history"),
        F.max("in_polls").alias("in_polls"),
        F.max("latest").alias("latest"),
    )


def flatten_item_states(states: DataFrame) -> DataFrame:
    """Flatten merged states. ``action`` is the result of upserting the polls into the history."""
    action = case_when(
        [(~col("in_polls"), "kept"), (col("in_history"), "updated")], "inserted"
    )
    return states.select(
        *ITEM_KEY_COLUMNS,
        "first_seen",
        col("latest.polled_at").alias("last_seen"),
        "servings",
        action.alias("action"),
        "latest.case_number",
        "latest.item_text",
    )


def item_revisions(records: DataFrame) -> DataFrame:
    """Return one row per item version (SCD Type 2), with its validity period and times served.

    A new version starts when an item's parsed JSON differs from its previous observation. Variants
    serialize to a canonical form, so a digest of that form is shuffled instead of the full item.
    """
    digest = unhex(sha2(to_json("item"), 256)).alias("digest")
    observations = (
        parse_records_with_id(records)
        .select(*ITEM_KEY_COLUMNS, *RECORD_ORDER, digest)
        .distinct()
    )
    versioned = (
        order_groups(observations, ITEM_KEY_COLUMNS, RECORD_ORDER)
        .scan(earlier=previous_value("digest"))
        .scan(version_no=total(expr("int(digest IS DISTINCT FROM earlier)")))
        .rows()
    )
    # Also emit each changed record under the version it supersedes, to set its `valid_to`.
    ends_version = expr(
        "explode(if(digest != earlier, array(false, true), array(false)))"
    )
    return (
        versioned.withColumn("ends", ends_version)
        .groupBy(
            *ITEM_KEY_COLUMNS, expr("int(version_no - int(ends))").alias("version_no")
        )
        .agg(
            min_by("record_id", struct(*RECORD_ORDER)).alias("record_id"),
            F.min("polled_at").alias("valid_from"),
            F.max(when(col("ends"), col("polled_at"))).alias("valid_to"),
            count_if(~col("ends")).alias("servings"),
        )
    )


def _build_item_states(
    observations: DataFrame, source_id: Column, polled: bool
) -> DataFrame:
    return observations.select(
        *ITEM_KEY_COLUMNS,
        col("polled_at").alias("first_seen"),
        lit(1).cast("bigint").alias("servings"),
        lit(not polled).alias("in_history"),
        lit(polled).alias("in_polls"),
        struct(
            "polled_at",
            lit(polled).alias("polled"),
            source_id.alias("source_id"),
            "pos",
            case_number().alias("case_number"),
            item_text().alias("item_text"),
        ).alias("latest"),
    )
