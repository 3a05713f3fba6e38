"""Classify HTTP status codes for the relay. A null status means no response was received."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull

from docketflow.functions.columns import ColumnOrName, as_column, case_when
from docketflow.protocol import FAILED_FETCH_STATUSES

# Transient client errors: expired token, request timeout, folder in use, too many requests.
_RETRYABLE_CLIENT_ERRORS = (401, 408, 409, 429)


def is_accepted(status: ColumnOrName = "status") -> Column:
    """Return whether the status is 2xx, the only confirmation that the payload was stored."""
    return as_column(status).between(200, 299)


def is_rejected(status: ColumnOrName = "status") -> Column:
    """Return whether the status is 400 or higher."""
    return as_column(status) >= 400


def is_permanent_client_error(status: ColumnOrName = "status") -> Column:
    """Return whether the status is a non-retryable 4xx error."""
    status = as_column(status)
    return status.between(400, 499) & ~status.isin(*_RETRYABLE_CLIENT_ERRORS)


def post_failed(status: ColumnOrName = "status") -> Column:
    """Return whether a POST was rejected or received no response; never null."""
    return isnull(status) | is_rejected(status)


def fetch_failed(status: ColumnOrName = "status") -> Column:
    """Return whether a download's body is unusable (no response, or 400-599); never null."""
    min_status = FAILED_FETCH_STATUSES[0]
    max_status = FAILED_FETCH_STATUSES[-1]
    return isnull(status) | as_column(status).between(min_status, max_status)


def post_outcome(status: ColumnOrName = "status") -> Column:
    """Classify a POST as ``transport_error`` (null), ``rejected`` (400+) or ``delivered``."""
    return case_when(
        [(isnull(status), "transport_error"), (is_rejected(status), "rejected")],
        "delivered",
    )


def fetch_outcome(status: ColumnOrName = "status") -> Column:
    """Classify a fetch as ``transport_error`` (null), ``http_error`` (400-599) or ``fetched``."""
    return case_when(
        [(isnull(status), "transport_error"), (fetch_failed(status), "http_error")],
        "fetched",
    )
