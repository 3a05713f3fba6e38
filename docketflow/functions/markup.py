"""Extract form inputs from HTML pages."""

import re
from collections.abc import Sequence
from functools import partial
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, StringType

from docketflow.functions.columns import ColumnOrName, apply_arrow_udf, or_empty

# Python rejects very long integer strings. No valid code point needs more than eight digits.
_OVERLONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_input_values(html: ColumnOrName, ids: Sequence[str]) -> Column:
    """Extract the ``value`` of the first ``<input>`` with each id; an empty string if missing.

    Parsing is lenient, as in a browser: markup inside comments, scripts and styles is ignored, and
    character entities are decoded.
    """
    return apply_arrow_udf(
        partial(_read_inputs, tuple(ids)), or_empty(html), ArrayType(StringType())
    )


class _InputCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.values: dict[str | None, str] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "input":
            attributes = dict(attrs)
            self.values.setdefault(attributes.get("id"), attributes.get("value") or "")

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def _read_inputs(ids: tuple[str, ...], page: str) -> list[str]:
    collector = _InputCollector()
    collector.feed(_OVERLONG_ENTITY.sub(r"&#\1", page))
    return [collector.values.get(input_id, "") for input_id in ids]
