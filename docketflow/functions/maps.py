"""Merge string maps such as request headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    map_concat,
    map_contains_key,
    map_filter,
)

from docketflow.functions.columns import ColumnOrName


def coalesce_empty_map(value: ColumnOrName) -> Column:
    """Replace null with an empty string map."""
    return coalesce(value, expr("CAST(map() AS map<string, string>)"))


def merge_maps(base: ColumnOrName, override: ColumnOrName) -> Column:
    """Merge two maps by case-sensitive key. Values in ``override`` take precedence, even if null."""
    override = coalesce_empty_map(override)
    base_only = map_filter(
        coalesce_empty_map(base), lambda key, _: ~map_contains_key(override, key)
    )
    return map_concat(base_only, override)
