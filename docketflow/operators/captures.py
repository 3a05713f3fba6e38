"""Classify responses captured as raw bytes."""

import codecs

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    startswith,
    substr,
    try_parse_json,
    when,
)

from docketflow.functions.columns import case_when, coalesce_false
from docketflow.operators.receipts import extract_error_message


def classify_captures(captures: DataFrame) -> DataFrame:
    """Detect the content kind of each captured response from its bytes alone.

    The kinds are ``missing``, ``empty``, ``not_utf8``, ``frames``, ``json_error``, ``json``,
    ``html`` and ``text``.
    """
    content, text = col("content"), col("text")
    has_bom = coalesce_false(startswith(content, lit(codecs.BOM_UTF8)))
    without_bom = substr(content, when(has_bom, len(codecs.BOM_UTF8) + 1).otherwise(1))
    is_json = text.rlike(r"\A[ \t\r\n]*[\[{]") & isnotnull(try_parse_json(text))
    content_kind = case_when(
        [
            (isnull(content), "missing"),
            (length(content) == 0, "empty"),
            (~is_valid_utf8(text), "not_utf8"),
            (text.rlike(r"\A[0-9]+\|"), "frames"),
            (
                is_json,
                when(isnull(extract_error_message(text)), "json").otherwise(
                    "json_error"
                ),
            ),
            (text.rlike(r"\A[ \t\r\n]*<"), "html"),
        ],
        "text",
    )
    return captures.withColumn("text", without_bom.cast("string")).select(
        "capture_id",
        "account_id",
        has_bom.alias("has_bom"),
        content_kind.alias("content_kind"),
    )
