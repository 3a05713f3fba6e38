"""Small general-purpose column helpers."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_non_empty(value: ColumnOrName) -> Column:
    """Return whether the string is neither null nor empty. Whitespace counts as non-empty."""
    return or_empty(value) != ""


def or_empty(value: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(value, lit(""))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def coalesce_false(value: ColumnOrName) -> Column:
    """Replace null with false."""
    return coalesce(value, lit(False))


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs."""
    (condition, result), *remaining_cases = cases
    expr = when(condition, result)
    for condition, result in remaining_cases:
        expr = expr.when(condition, result)
    return expr.otherwise(otherwise)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the names whose condition is true, in order, separated by ``", "``."""
    return concat_ws(
        ", ", *(when(condition, name) for name, condition in conditions.items())
    )


def array_find_first(
    values: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the first array element that satisfies ``predicate``, or null if none does."""
    return get(F.filter(values, predicate), 0)


def evaluate_once(value: Column) -> Column:
    """Prevent re-evaluation of an expensive expression. Select the result as a top-level column.

    Predicate pushdown inlines a column's expression into every filter on it, evaluating it several
    times per row. The optimizer cannot push those filters past this single-element ``explode``.
    """
    return explode(array(value))


def apply_arrow_udf(
    func: Callable[[Any], Any],
    value: ColumnOrName,
    return_type: DataType,
    vectorized: bool = False,
) -> Column:
    """Apply a Python function to the non-null values of a column, in Arrow batches.

    A ``vectorized`` function receives the entire batch, including nulls, and returns a list.
    """
    arrow_type = to_arrow_type(return_type)

    def apply(batch: pa.Array) -> pa.Array:
        if vectorized:
            return pa.array(func(batch), arrow_type)
        results = [None if x is None else func(x) for x in batch.to_pylist()]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, return_type)(value)
