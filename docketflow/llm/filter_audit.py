"""Audit how document filters interact by measuring what each removes in every possible order.

Whether a document fails a filter does not depend on filter order. Each document is therefore
evaluated once, its failures are stored in a bitmask, and documents are counted by mask. Metrics for
every order are derived from this small aggregate without rescanning the documents.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_or,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    get,
    getbit,
    length,
    lit,
    posexplode,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docketflow.functions.columns import (
    as_column,
    or_empty,
    coalesce_false,
    coalesce_zero,
)
from docketflow.llm.texts import extract_words
from docketflow.operators.bloom import prefilter_by_keys
from docketflow.operators.joins import join_lookup
from docketflow.session import checkpoint

# Permuting more filters than this would produce over 250,000 rows per `part`.
MAX_ORDERED_FILTERS = 7

# Salting spreads the duplicates of one text over at most this many tasks.
_NUM_SALTS = 1024
_ROW_KEY = ["doc_id", "part", "hash"]


def standard_rules() -> dict[str, Column]:
    """Return failure predicates: too short, too repetitive, too much uppercase, or any markup."""
    text, words = col("text"), col("words")
    return {
        "A": size(words) < 50,
        "B": _count(size(array_distinct(words))) * 100 < _count(size(words)) * 65,
        "C": _count(regexp_count(text, lit("[A-Z]"))) * 100 > _count(length(text)) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def compute_failure_masks(
    docs: DataFrame, rules: Mapping[str, Column], group_col: Column | str = "source"
) -> DataFrame:
    """Return each document's ``doc_id``, group (``part``) and ``mask`` of failed filters.

    Bit ``n`` corresponds to the ``n``-th entry in ``rules``. Rules are failure predicates on the
    ``text`` and ``words`` columns, and a null result counts as a pass. The next bit flags
    duplicates: rows whose text also appears with a smaller ``doc_id``, in any group and whether or
    not that row passes the filters.

    Null texts and groups are treated as empty strings, and texts are never truncated. Identical
    rows are collapsed into one, with their count in ``rows``. Rows with the same id are not flagged
    as duplicates of each other, and rows with a null id are excluded from duplicate detection.
    Other columns are ignored.
    """
    group_key = or_empty(as_column(group_col).cast("string")).alias("part")
    texts = docs.select("doc_id", group_key, or_empty("text").alias("text"))
    texts = texts.withColumn("hash", xxhash64("text"))
    bits = [
        when(predicate, 1 << n).otherwise(0)
        for n, predicate in enumerate(rules.values())
    ]
    tokenized = texts.withColumn("words", extract_words("text"))
    rule_masks = checkpoint(
        tokenized.select(*_ROW_KEY, sum(bits, lit(0).cast("long")).alias("mask"))
    )

    duplicates = _find_duplicates(texts, rule_masks).withColumn(
        "mask", lit(1 << len(rules))
    )
    failures = rule_masks.withColumn("rows", lit(1)).unionByName(
        duplicates, allowMissingColumns=True
    )
    masks = failures.groupBy(*_ROW_KEY).agg(
        bit_or("mask").alias("mask"), F.sum("rows").alias("rows")
    )
    return masks.drop("hash")


def trace_filter_order(
    masks: DataFrame, filter_names: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add per-document results for one filter order to the output of :func:`compute_failure_masks`.

    ``filter_names`` lists the filters in bit order, and ``order`` contains some or all of them.
    Adds ``failed``, the filters the document fails in that order, and ``removed_by``, the first of
    them (null if the document is kept). Existing columns with those names are replaced.
    """
    if unknown := sorted(set(order) - set(filter_names)):
        raise ValueError(f"no filter is called {', '.join(unknown)}")
    failure_cols = (
        when(getbit("mask", lit(filter_names.index(name))) == 1, name) for name in order
    )
    failed_filters = array_compact(array(*failure_cols).cast("array<string>"))
    return masks.withColumns(
        {"failed": failed_filters, "removed_by": get(failed_filters, 0)}
    )


def count_failures(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column],
    group_col: Column | str = "source",
) -> DataFrame:
    """Count ``documents`` by the ``part`` and ``mask`` from :func:`compute_failure_masks`.

    ``good`` and ``toxic`` count documents with any ``labels`` row where ``quality`` or ``toxic``,
    respectively, is 1. Duplicate rows are all counted, and rows with a null id are unlabelled.
    """
    masks = compute_failure_masks(docs, rules, group_col)
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    conditions = {
        "documents": lit(True),
        "good": coalesce_false("good"),
        "toxic": coalesce_false("toxic"),
    }
    sums = (
        coalesce_zero(F.sum(when(c, col("rows")))).alias(name)
        for name, c in conditions.items()
    )
    return (
        join_lookup(masks, label_flags, ["doc_id"]).groupBy("part", "mask").agg(*sums)
    )


def audit_filter_orders(counts: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Compute filter metrics for each ``part``, ``filter_order`` and 1-based ``step``.

    ``counts`` comes from :func:`count_failures`, and ``filter_names`` lists the filters in bit
    order. ``kept`` and ``removed`` count the documents that the step retains and drops, and
    ``good_lost`` and ``toxic_lost`` count the dropped documents with each label. ``redundant``
    counts documents that fail the filter but were dropped by an earlier step. Two metrics are
    independent of order: ``unique_fails`` counts documents that fail only this filter, and
    ``shapley`` is its ``removed`` count summed over all orders. All-zero rows are included.
    """
    if len(filter_names) > MAX_ORDERED_FILTERS:
        raise ValueError(
            f"at most {MAX_ORDERED_FILTERS} filters can be audited in every order"
        )
    filter_indices = range(len(filter_names))
    orders = ",".join(
        "".join(map(str, order)) for order in permutations(filter_indices)
    )
    bits = transform(
        split("order", ""), lambda n: F.pow(lit(2), n.cast("int")).cast("long")
    )
    prior_bits = F.slice("bits", 1, col("before"))
    steps = (
        counts.groupBy("part")
        .agg(collect_list(struct("mask", "documents", "good", "toxic")).alias("masks"))
        .withColumn("order", explode(split(lit(orders), ",")))
        .withColumn("bits", bits)
        .select("*", posexplode("bits").alias("before", "own"))
        .withColumn(
            "earlier",
            aggregate(prior_bits, lit(0).cast("long"), lambda acc, x: acc + x),
        )
    )

    def sum_if(count_expr: str, condition: str) -> Column:
        return expr(
            f"aggregate(masks, 0L, (sum, m) -> sum + if({condition}, {count_expr}, 0L))"
        )

    fails_current = "m.mask & own != 0"
    passes_prior = "m.mask & earlier = 0"
    ordered_names = transform(
        split("order", ""), lambda n: lit(list(filter_names))[n.cast("int")]
    )
    # Each filter that a document fails is its first failure in an equal share of the permutations.
    shapley_expr = (
        f"m.documents * ({factorial(len(filter_names))} DIV bit_count(m.mask))"
    )
    return steps.select(
        "part",
        array_join(ordered_names, "").alias("filter_order"),
        (col("before") + 1).alias("step"),
        sum_if("m.documents", f"{passes_prior} AND NOT {fails_current}").alias("kept"),
        sum_if("m.documents", f"{passes_prior} AND {fails_current}").alias("removed"),
        sum_if("m.documents", f"NOT {passes_prior} AND {fails_current}").alias(
            "redundant"
        ),
        sum_if("m.documents", "m.mask = own").alias("unique_fails"),
        sum_if("m.good", f"{passes_prior} AND {fails_current}").alias("good_lost"),
        sum_if("m.toxic", f"{passes_prior} AND {fails_current}").alias("toxic_lost"),
        sum_if(shapley_expr, fails_current).alias("shapley"),
    )


def _find_duplicates(texts: DataFrame, rule_masks: DataFrame) -> DataFrame:
    """Return the rows whose hash and text also appear in a row with a smaller id.

    Only texts with a shared hash are compared, and the join key is salted to mitigate skew. Only
    the minimum id of each text is needed, so that row is replicated once per salt for the join.
    """
    hash_flags = rule_masks.groupBy("hash").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_hashes = hash_flags.filter("is_shared").select("hash")
    prefiltered = prefilter_by_keys(
        texts.filter("doc_id IS NOT NULL"), shared_hashes, ["hash"]
    )
    salt = xxhash64("doc_id").bitwiseAND(_NUM_SALTS - 1)
    candidates = checkpoint(
        join_lookup(prefiltered, shared_hashes, ["hash"], "left_semi").withColumn(
            "salt", salt
        )
    )

    join_keys = ["hash", "text", "salt"]
    originals = (
        candidates.groupBy(*join_keys)
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("hash", "text")
        .agg(F.min("doc_id").alias("doc_id"), collect_list("salt").alias("salts"))
        .select("hash", "text", explode("salts").alias("salt"), "doc_id")
    )
    keys_match = [col(f"later.{name}") == col(f"earlier.{name}") for name in join_keys]
    condition = [*keys_match, col("earlier.doc_id") < col("later.doc_id")]
    duplicates = candidates.alias("later").join(
        originals.alias("earlier"), condition, "left_semi"
    )
    return duplicates.select(*_ROW_KEY)


def _count(value: Column) -> Column:
    """Cast to long, since multiplying a very large text length by 100 overflows a 32-bit int."""
    return value.cast("long")
