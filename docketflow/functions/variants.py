"""Strictly typed accessors for JSON stored as Spark variants.

Casting a variant coerces types, so ``"12"``, ``12.5`` and ``true`` all become integers. These
accessors return a value only if it has the requested JSON type, and null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    from_json,
    is_variant_null,
    isnotnull,
    schema_of_variant,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from docketflow.functions.columns import (
    ColumnOrName,
    evaluate_once,
    case_when,
    coalesce_false,
)

# Falsy values as serialized by `to_json`.
_FALSY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def parse_variant(text: ColumnOrName) -> Column:
    """Parse JSON text into a variant; null if invalid. Select the result as a top-level column."""
    return evaluate_once(try_parse_json(text))


def get_field(value: ColumnOrName, *names: str) -> Column:
    """Get the field at the case-sensitive path ``names``; null if absent, a variant if JSON null."""
    path = "$" + "".join(f'["{name}"]' for name in names)
    return try_variant_get(value, path, "variant")


def get_field_text(text: ColumnOrName, name: Column) -> Column:
    """Extract a JSON object's field as text, preserving the key order that a variant would lose.

    String values are returned unquoted.
    """
    return try_element_at(from_json(text, "map<string, string>"), name)


def as_integer(value: ColumnOrName) -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in 64 bits."""
    return _get_if_type(value, "BIGINT")


def as_string(value: ColumnOrName) -> Column:
    """Extract and unescape a JSON string."""
    return _get_if_type(value, "STRING")


def as_boolean(value: ColumnOrName) -> Column:
    """Extract a JSON boolean."""
    return _get_if_type(value, "BOOLEAN")


def as_array(value: ColumnOrName, path: Column | str = "$") -> Column:
    """Extract the JSON array at ``path`` as an array of variants."""
    return try_variant_get(value, path, "array<variant>")


def as_map(value: ColumnOrName, path: Column | str = "$") -> Column:
    """Extract the JSON object at ``path`` as a map from field name to variant."""
    return try_variant_get(value, path, "map<string, variant>")


def array_length(value: ColumnOrName, path: Column | str = "$") -> Column:
    """Return the length of the array at ``path``; casting to booleans avoids copying elements."""
    return array_size(try_variant_get(value, path, "array<boolean>"))


def is_object(value: ColumnOrName, path: Column | str = "$") -> Column:
    """Return whether the value at ``path`` is a JSON object; never null."""
    return isnotnull(try_variant_get(value, path, "struct<>"))


def is_truthy(value: ColumnOrName) -> Column:
    """Return true unless the value is missing, null, false, 0 or an empty string, array or object."""
    return coalesce_false(~to_json(value).isin(*_FALSY_VALUES))


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name.

    One of the strings ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    schema = schema_of_variant(value)
    return case_when(
        [
            (is_object(value), "object"),
            (schema == "STRING", "string"),
            (isnotnull(array_length(value)), "array"),
            (is_variant_null(value), "null"),
            (schema == "BOOLEAN", "boolean"),
            (isnotnull(value), "number"),
        ]
    )


def _get_if_type(value: ColumnOrName, sql_type: str) -> Column:
    return when(
        schema_of_variant(value) == sql_type, try_variant_get(value, "$", sql_type)
    )
