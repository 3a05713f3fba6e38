"""Search downloaded API descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    exists,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    map_filter,
    map_keys,
    to_json,
    try_element_at,
    when,
)

from docketflow.functions.columns import case_when, array_find_first
from docketflow.functions.json_text import search_json
from docketflow.functions.variants import as_map, as_string, is_truthy, get_field_text
from docketflow.operators.downloads import Downloads, analyse_distinct_objects

_MATCH_COLUMNS = ("parent_key", "matched_key", "value_json")


def find_json_key(docs: DataFrame | Downloads, search_term: str) -> DataFrame:
    """Find a key containing ``search_term``, and its value, in each download's top two levels.

    The first top-level match takes precedence. Otherwise, the first match in the last top-level
    object that contains one is used. The outcome is ``not_found`` if the selected match has an
    empty value, and ``error`` if the download failed or is not a JSON object.
    """
    found = col("found")
    outcome = case_when([(found, "found"), (~found, "not_found")], "error")
    match_columns = [when(found, col(name)).alias(name) for name in _MATCH_COLUMNS]
    results = analyse_distinct_objects(
        docs, lambda objects: _find_best_matches(objects, search_term), "left"
    )
    return results.select("doc_id", outcome.alias("outcome"), *match_columns)


def search_json_deep(docs: DataFrame, search_term: str) -> DataFrame:
    """Return JSON Pointers to keys and string values containing ``search_term``, at any depth."""
    matches = inline(search_json("body", search_term))
    results = analyse_distinct_objects(
        docs, lambda objects: objects.select("digest", matches)
    )
    return results.select("doc_id", "pointer", "matched_in", "depth")


def _find_best_matches(objects: DataFrame, search_term: str) -> DataFrame:
    """Select the best matching key for each object.

    Variants provide the JSON types, but only the raw text preserves key order.
    """

    def is_match(key: Column) -> Column:
        return key.contains(search_term)

    parents = map_filter(
        "top", lambda _, value: exists(map_keys(as_map(value)), is_match)
    )
    last_parent = try_element_at(
        array_intersect(json_object_keys("body"), map_keys(parents)), lit(-1)
    )
    parent = col("parent_key")
    key = col("matched_key")
    siblings = coalesce(as_map(try_element_at("top", parent)), "top")
    is_string = isnotnull(as_string("value"))
    value_json = when(is_string, to_json("value")).otherwise(
        get_field_text("text", key)
    )
    return (
        objects.withColumn("top", as_map("root"))
        .withColumn("parent_key", when(~exists(map_keys("top"), is_match), last_parent))
        .withColumn("text", coalesce(get_field_text("body", parent), "body"))
        .withColumn("matched_key", array_find_first(json_object_keys("text"), is_match))
        .withColumn("value", try_element_at(siblings, key))
        .withColumns({"found": is_truthy("value"), "value_json": value_json})
        .select("digest", "found", *_MATCH_COLUMNS)
    )
