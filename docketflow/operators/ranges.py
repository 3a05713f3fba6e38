"""Compact range predicates over a batch's ids, for Parquet predicate pushdown and data skipping."""

import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, explode, isnotnull, lit

_MAX_RANGES = 32
_MAX_CELLS = 4096
# Ids are bucketed at widths 2**8, 2**16 and so on; the coarsest level always fits in _MAX_CELLS.
_CELL_BITS = list(range(8, 64, 8))


def build_range_predicate(df: DataFrame, col_name: str) -> Column:
    """Build a predicate on the integer column ``col_name`` that covers all its values in ``df``.

    The ranges exclude the widest gaps between values, so a few late-arriving old ids do not pull in
    everything between them and the new ones. At most ``_MAX_CELLS`` rows are collected.
    """
    bucket_id = call_function("shiftright", col(col_name).cast("bigint"), col("bits"))
    buckets = (
        df.filter(isnotnull(col_name))
        .select(col_name, explode(lit(_CELL_BITS)).alias("bits"))
        .groupBy("bits", bucket_id)
        .agg(F.min(col_name).alias("low"), F.max(col_name).alias("high"))
        .orderBy(desc("bits"))
        .take(_MAX_CELLS)
    )
    if len(buckets) == _MAX_CELLS:
        buckets = [row for row in buckets if row.bits > buckets[-1].bits]
    finest_ranges = sorted(
        (row.low, row.high) for row in buckets if row.bits == buckets[-1].bits
    )
    if not finest_ranges:
        return lit(False)

    gaps = [(prev[1], curr[0]) for prev, curr in pairwise(finest_ranges)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    lower_bounds = [finest_ranges[0][0], *(end for _, end in widest_gaps)]
    upper_bounds = [*(start for start, _ in widest_gaps), finest_ranges[-1][1]]
    return reduce(operator.or_, map(col(col_name).between, lower_bounds, upper_bounds))
