"""Blocked Bloom filters stored as tables of 64-bit words.

All bits for a key fall in one word, so a filter is built with one aggregation and probed with one
join. At four keys per word, the false positive rate is about 0.4%. Keys are hashed, so their data
types must match between build and probe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from docketflow.functions.columns import coalesce_false

KEYS_PER_WORD = 4

_BITS_PER_KEY = 6
# At 16 bytes for a word and its index, this caps a broadcast filter at 32 MB of data.
_MAX_BROADCAST_WORDS = 1 << 21


def build_filter(df: DataFrame, keys: Sequence[str], num_words: Column) -> DataFrame:
    """Build a filter of ``num_words`` words, returning each non-zero ``word`` and its ``bits``."""
    return df.groupBy(_word(keys, num_words).alias("word")).agg(
        bit_or(_bits(keys)).alias("bits")
    )


def probe_filter(
    df: DataFrame,
    keys: Sequence[str],
    bloom_filter: DataFrame,
    num_words: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, which is false only if the key is definitely not in the filter."""
    probes = df.withColumns({"_word": _word(keys, num_words), "_wanted": _bits(keys)})
    joined = probes.join(
        bloom_filter.selectExpr("word AS _word", "bits AS _bits"), "_word", "left"
    )
    return joined.select(
        *df.columns,
        coalesce_false(expr("_bits & _wanted = _wanted")).alias(output_column),
    )


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``history``, without shuffling it, to the keys in ``batch`` plus false positives.

    Use this before an exact join between a growing table and a batch too large to broadcast, so
    that only candidate matches are shuffled. The filter size is fixed, so a batch with very many
    keys only raises the false positive rate.
    """
    num_words = lit(_MAX_BROADCAST_WORDS)
    bloom_filter = broadcast(build_filter(batch, keys, num_words))
    return (
        probe_filter(history, keys, bloom_filter, num_words, "_maybe")
        .filter("_maybe")
        .drop("_maybe")
    )


def _word(keys: Sequence[str], num_words: Column) -> Column:
    return pmod(xxhash64(*keys), num_words)


def _bits(keys: Sequence[str]) -> Column:
    """Return a key's bitmask within its word. Each position uses six bits of a second hash."""
    hash_expr = f"xxhash64('bits', {', '.join(keys)})"
    bit_positions = [
        f"int(shiftright({hash_expr}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    ]
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
