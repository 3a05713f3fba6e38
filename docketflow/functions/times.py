"""Arithmetic on timestamps without a time zone.

Built-ins such as ``date_trunc`` and ``unix_micros`` use the session time zone and shift timestamps
that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    expr,
    isnotnull,
    lit,
    pmod,
    regexp_substr,
    weekday,
)

from docketflow.functions.columns import ColumnOrName, as_column

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ISO_SECONDS_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division; ``/`` would convert the operands to doubles."""
    return call_function("div", as_column(dividend), lit(divisor))


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return integer_divide(as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def floor_to(micros: Column, interval_micros: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval_micros``."""
    return micros - pmod(micros, lit(interval_micros))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return integer_divide(
        as_column(end) - as_column(start), expr("INTERVAL '0.001' SECOND")
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return from_micros(floor_to(to_micros(timestamp), HOUR))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def is_iso_seconds(text: Column) -> Column:
    """Return whether the text is a valid timestamp in exactly ``yyyy-MM-ddTHH:mm:ss`` format."""
    return isnotnull(
        regexp_substr(text, lit(_ISO_SECONDS_PATTERN)).try_cast("timestamp_ntz")
    )
