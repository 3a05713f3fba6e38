"""Parse the portal's partial-page responses: sequences of ``length|type|id|content|`` frames."""

import re

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from docketflow.functions.columns import ColumnOrName, case_when, apply_arrow_udf
from docketflow.functions.urls import strip_query
from docketflow.protocol import ERROR_PAGE, LOGIN_PAGE

REDIRECT_FRAME = "pageRedirect"
ERROR_FRAME = "error"

_FRAME_SCHEMA = (
    StructType()
    .add("content_length", IntegerType())
    .add("frame_type", StringType())
    .add("frame_id", StringType())
    .add("content", StringType())
)
_FRAME_HEADER_PATTERN = re.compile(r"0*([0-9]{1,10})\|([^|]*)\|([^|]*)\|")


def parse_frames(body: ColumnOrName) -> Column:
    """Parse a response into an array of frame structs; null if empty or any part is malformed.

    Content may contain ``|``, so frame boundaries are determined by the length prefix.
    """
    return apply_arrow_udf(_split_frames, body, ArrayType(_FRAME_SCHEMA))


def classify_redirect(target: Column, otherwise: str) -> Column:
    """Classify a redirect target as ``login_required``, ``server_error`` or the given default."""
    page = strip_query(target)
    return case_when(
        [(page == LOGIN_PAGE, "login_required"), (page == ERROR_PAGE, "server_error")],
        otherwise,
    )


def _split_frames(body: str) -> list[tuple[int, str, str, str]] | None:
    frames = []
    start = 0
    while start < len(body):
        header = _FRAME_HEADER_PATTERN.match(body, start)
        if header is None:
            return None
        length = int(header[1])
        end = header.end() + length
        if not body.startswith("|", end):
            return None
        frames.append((length, header[2], header[3], body[header.end() : end]))
        start = end + 1
    return frames or None
