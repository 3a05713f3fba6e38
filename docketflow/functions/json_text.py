"""JSON string operations unsuited to variants, which sort keys and lack recursive traversal."""

import json
import re
from functools import partial
from typing import Any

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from docketflow.functions.columns import ColumnOrName, apply_arrow_udf

_MATCH_SCHEMA = (
    StructType()
    .add("pointer", StringType())
    .add("matched_in", StringType())
    .add("depth", IntegerType())
)

# Matches an escaped backslash, which must be skipped, or an escaped non-ASCII character.
_ESCAPE = re.compile(
    r"\\\\|(\\ud[89ab][0-9a-f]{2}\\ud[c-f][0-9a-f]{2}|\\u(?!00[0-7]|d[89a-f])[0-9a-f]{4})",
    re.IGNORECASE,
)
_LINE_BREAK = re.compile(r"[\r\n][ \t\r\n]*")


def normalize_json(text: ColumnOrName) -> Column:
    """Collapse JSON to one line and unescape non-ASCII characters; null for invalid JSON.

    Key order and number formatting are preserved.
    """
    return apply_arrow_udf(_normalize_json, text, StringType())


def search_json(text: ColumnOrName, needle: str) -> Column:
    """Find every key and string value containing ``needle``, with its RFC 6901 pointer and depth."""
    return apply_arrow_udf(
        partial(_search_json, needle), text, ArrayType(_MATCH_SCHEMA)
    )


def _load(text: str) -> Any:
    """Parse JSON for its structure and strings only; numbers of any length are skipped."""
    return json.loads(text, parse_int=len, parse_float=len)


def _normalize_json(text: str) -> str | None:
    try:
        _load(text)
    except (ValueError, RecursionError):
        return None
    one_line = _LINE_BREAK.sub("", text).strip()
    return _ESCAPE.sub(lambda m: json.loads(f'"{m[1]}"') if m[1] else m[0], one_line)


def _search_json(needle: str, text: str) -> list[tuple[bytes, str, int]] | None:
    try:
        stack = [("", 0, _load(text))]
    except (ValueError, RecursionError):
        return None
    matches = []
    while stack:
        pointer, depth, value = stack.pop()
        if isinstance(value, dict):
            for key, child in value.items():
                child_pointer = f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}"
                stack.append((child_pointer, depth + 1, child))
                if needle in key:
                    matches.append((child_pointer, "key", depth + 1))
        elif isinstance(value, list):
            stack.extend(
                (f"{pointer}/{i}", depth + 1, child) for i, child in enumerate(value)
            )
        elif isinstance(value, str) and needle in value:
            matches.append((pointer, "value", depth))
    # A key may contain an unpaired surrogate, which cannot be encoded as UTF-8.
    return [
        (pointer.encode(errors="replace"), matched_in, depth)
        for pointer, matched_in, depth in matches
    ]
