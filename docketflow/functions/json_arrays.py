"""Split a JSON array into the raw text of its elements.

Spark's parser reformats numbers, sorts keys and rejects a whole document if one value is too long,
too deeply nested or has a duplicate key. This parser keeps elements verbatim, with no such limits.
"""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple, NoReturn

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

JSON_STRING = r'"(?:[^"\\]+|\\.)*+"'

_SPACE = re.compile(r"[ \t\r\n]*")
_STRING_OR_BRACKET = re.compile(JSON_STRING + r"|[\[\]{}]")


def extract_array_elements(text: Column, key: Column) -> Column:
    """Extract the elements of a root JSON array, or of the array under ``key`` in a root object.

    Returns a struct whose ``elements`` field holds each element's raw text. The field is empty if
    the key is missing and null if the value is not an array. The struct is null for invalid JSON.
    """

    def extract_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
        # The text is null in nearly all rows, so filter those out before the per-row loop.
        indices = pc.indices_nonzero(texts.is_valid())
        non_null_rows = zip(
            indices.to_pylist(), texts.take(indices), keys.take(indices)
        )
        results = [None] * len(texts)
        for index, row_text, row_key in non_null_rows:
            results[index] = _extract_array_elements(row_text.as_py(), row_key.as_py())
        return pa.array(results, pa.struct({"elements": pa.list_(pa.string())}))

    return arrow_udf(extract_batch, "struct<elements: array<string>>")(
        make_valid_utf8(text), key
    )


def locate_array(text: str, key: str) -> tuple[int, int, int]:
    """Return the array's start and end offsets, and the end offset of the root JSON value.

    The array is selected as in :func:`extract_array_elements`, and its span starts at its key. The
    span covers only the key if the value is not an array, and is empty if neither key nor array
    exists. Raises ``ValueError`` for invalid JSON.
    """
    scanner = _JsonScanner(text)
    parsed_array = scanner.array_under(key)
    return parsed_array.start, parsed_array.end, scanner.place


def _extract_array_elements(text: str, key: str) -> tuple[list[str] | None] | None:
    try:
        return (_JsonScanner(text).array_under(key).elements,)
    except ValueError:
        return None


class _ParsedArray(NamedTuple):
    elements: list[str] | None
    start: int = 0
    end: int = 0


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


class _JsonScanner:
    """Scanner for the outer levels of a JSON document. Raises ``ValueError`` on invalid input."""

    def __init__(self, text: str) -> None:
        self._text, self.place = text, 0
        self._decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=_reject_constant
        )

    def array_under(self, key: str) -> _ParsedArray:
        """Consume the root value and return its array, using the last occurrence of ``key``."""
        if not self.take("{"):
            elements = self.elements()
            return (
                _ParsedArray(None)
                if elements is None
                else _ParsedArray(elements, 0, self.place)
            )
        result = _ParsedArray([])
        for _ in self.entries("}"):
            start = self.place
            name = self.value()
            name_end = self.place
            if not (name.startswith('"') and self.take(":")):
                raise ValueError("expected a member")
            elements = self.elements()
            if json.loads(name) == key:
                result = _ParsedArray(
                    elements, start, name_end if elements is None else self.place
                )
        return result

    def take(self, token: str) -> bool:
        """Skip whitespace, consume ``token`` if it comes next, and return whether it matched."""
        self.place = _SPACE.match(self._text, self.place).end()
        if matched := self._text.startswith(token, self.place):
            self.place += len(token)
        return matched

    def entries(self, closing_token: str) -> Iterator[None]:
        """Yield before each entry of the array or object that was just opened."""
        if self.take(closing_token):
            return
        yield
        while self.take(","):
            yield
        if not self.take(closing_token):
            raise ValueError(f"expected {closing_token}")

    def elements(self) -> list[str] | None:
        """Consume the next value and return its elements, or ``None`` if it is not an array."""
        if self.take("["):
            return [self.value() for _ in self.entries("]")]
        self.value()
        return None

    def value(self) -> str:
        """Consume the next value and return its raw text."""
        start = _SPACE.match(self._text, self.place).end()
        try:
            _, self.place = self._decoder.raw_decode(self._text, start)
        except RecursionError:
            self.place = self._closing_bracket(start)
        return self._text[start : self.place]

    def _closing_bracket(self, start: int) -> int:
        depth = 0
        for token in _STRING_OR_BRACKET.finditer(self._text, start):
            depth += (token[0] in "[{") - (token[0] in "]}")
            if depth == 0:
                return token.end()
        raise ValueError("a bracket is never closed")
