"""Probabilistic summaries of receipts: distinct counts, quantiles and a Bloom filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
)

from docketflow.functions.columns import is_non_empty
from docketflow.functions.statuses import post_outcome
from docketflow.functions.times import week_start
from docketflow.operators.bloom import KEYS_PER_WORD, build_filter, probe_filter
from docketflow.operators.receipts import (
    DELIVERY_KEY_COLUMNS,
    filter_accepted_receipts,
    deduplicate_receipts,
)

_LATENCY_PERCENTILES = (50, 95, 99)


def build_daily_case_sketches(receipts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of case numbers per feed and day.

    At the default size, a sketch uses at most 16 KB with a relative error of about 0.8%.
    """
    return (
        receipts.filter(is_non_empty("case_number"))
        .groupBy("feed", to_date("sent_at").alias("day"))
        .agg(hll_sketch_agg("case_number", lg_config_k).alias("sketch"))
    )


def estimate_distinct_cases(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and total distinct cases per feed by merging daily sketches."""
    periods = create_map(
        lit("day"), "day", lit("week"), week_start("day"), lit("total"), lit(None)
    )
    return (
        sketches.select(
            "feed", "sketch", explode(periods).alias("grain", "period_start")
        )
        .groupBy("feed", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("cases"))
    )


def approx_latency_quantiles(receipts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate latency percentiles per account and outcome, with rank error <= 1/``accuracy``."""
    responses = receipts.filter("status IS NOT NULL AND elapsed_ms IS NOT NULL")
    quantiles = percentile_approx(
        "elapsed_ms", [p / 100 for p in _LATENCY_PERCENTILES], accuracy
    )
    return (
        deduplicate_receipts(responses, "account_id", "status", "elapsed_ms")
        .groupBy("account_id", post_outcome().alias("outcome"))
        .agg(
            count("*").alias("requests"),
            *(
                quantiles[i].alias(f"p{p}_ms")
                for i, p in enumerate(_LATENCY_PERCENTILES)
            ),
        )
    )


def build_accepted_key_filter(receipts: DataFrame) -> DataFrame:
    """Build a Bloom filter of accepted item keys, storing its size in each row's ``words`` column.

    The filter grows with the ledger. It is a table, so it need not fit on a single machine.
    """
    accepted = filter_accepted_receipts(receipts)
    num_words = lit(accepted.count() // KEYS_PER_WORD + 1).cast("bigint")
    return build_filter(accepted, DELIVERY_KEY_COLUMNS, num_words).withColumn(
        "words", num_words
    )


def probe_accepted_keys(keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_delivered`` to item keys. False guarantees that the item was never accepted."""
    num_words = bloom_filter.select(F.max("words")).scalar()
    return probe_filter(
        keys, DELIVERY_KEY_COLUMNS, bloom_filter, num_words, "maybe_delivered"
    )
