"""Send one HTTP request per row from the executors, capturing every failure in columns."""

import logging
import os
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.cookiejar import DefaultCookiePolicy
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, StructType

from docketflow.functions.columns import apply_arrow_udf
from docketflow.protocol import FAILED_FETCH_STATUSES, REQUEST_TIMEOUT_SECONDS
from docketflow.sources.replies import Credential, decode_and_redact_body

log = logging.getLogger(__name__)

# The column that holds a row's request spec, and an optional column that is passed to the
# transport as `Request.context` but not sent.
REQUEST = "request"
CONTEXT = "context"

_EXCHANGE_SCHEMA = """
    _id bigint, _time timestamp_ntz, elapsed_ms int, status int, headers map<string, string>,
    body string, content binary, damaged boolean, masked boolean, error string"""
_MAX_BUFFERED_RESPONSES = 512


class Request(NamedTuple):
    """An HTTP request passed to a transport."""

    method: str
    url: str
    headers: dict[str, str]
    body: bytes | None
    timeout: float
    context: Any = None


class Response(NamedTuple):
    """An HTTP response returned by a transport. Transports raise if they get no response.

    A bytes ``body`` is decoded with the ``Content-Type`` charset, defaulting to UTF-8.
    """

    status: int
    body: bytes | str | None = None
    headers: Mapping[str, str] | None = None


class Auth(NamedTuple):
    """Basic authentication if ``user`` is set, otherwise a bearer token.

    ``secret_ref`` holds only the secret's name. The executor resolves it at send time, so the value
    never appears in a query plan, a row or a checkpoint.
    """

    secret_ref: Column
    user: Column | None = None


class NetworkTransport:
    """Sends real requests with the ``requests`` package, reusing connections within a thread."""

    def __init__(self) -> None:
        self._sessions: dict[int, Any] = {}

    def __call__(self, request: Request) -> Response:
        thread_id = threading.get_ident()
        if thread_id not in self._sessions:
            self._sessions[thread_id] = self.open_session()
        response = self._sessions[thread_id].request(
            request.method,
            request.url,
            headers=request.headers,
            data=request.body,
            timeout=request.timeout,
            # A redirected POST would become a GET of a login page and appear to succeed.
            allow_redirects=request.method == "GET",
        )
        response.headers.pop("Set-Cookie", None)
        return Response(response.status_code, response.content, dict(response.headers))

    def open_session(self) -> Any:
        """Create a ``requests.Session``; override this to add proxies, certificates or adapters."""
        import requests

        session = requests.Session()
        # Sessions are shared across accounts, so block cookies to prevent leaks between them.
        session.cookies.set_policy(DefaultCookiePolicy(allowed_domains=[]))
        return session


def environment_secret(name: str) -> str:
    """Read a secret from the executor's environment variable ``name``."""
    if not os.environ.get(name or ""):
        raise LookupError(f"no secret is set under the name {name!r}")
    return os.environ[name]


def request(
    method: str,
    url: Column,
    headers: Mapping[str, Column | str] | Column | None = None,
    body: Column | None = None,
    auth: Auth | None = None,
    validation_error: Column | None = None,
    envelope_key: Column | None = None,
    strict: bool = False,
) -> Column:
    """Build the request struct column for :meth:`HttpClient.send`. Null headers are omitted.

    A non-null ``validation_error`` skips the request and becomes the row's error. ``envelope_key``
    marks the response as a feed, whose items must not be altered. With ``strict``, a response with
    invalid bytes gets a null text body, which suits downloads that may be binary.
    """
    if not isinstance(headers, Column):
        headers = create_map(
            *(lit(part) for pair in (headers or {}).items() for part in pair)
        )
    fields = {
        "method": lit(method),
        "url": url,
        "headers": headers.cast("map<string, string>"),
        "body": lit(body).cast("binary"),
        "obstacle": validation_error,
        "envelope_key": envelope_key,
        "strict": lit(True) if strict else None,
        **(auth._asdict() if auth else {}),
    }
    return struct(*(col.alias(name) for name, col in fields.items() if col is not None))


def response_bytes() -> Column:
    """Return the raw body bytes of a response from :meth:`HttpClient.send`."""
    return coalesce("content", F.col("body").cast("binary"))


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client with a configurable transport, secret lookup and concurrency limit.

    ``max_concurrency`` caps in-flight requests across the cluster, and responses are logged in
    batches of ``max_concurrency * wave_depth``. ``None`` sends a single batch from all cores, which
    suits dry runs and other transports that call no real service. Requests are not retried.
    ``keep_bytes`` stores a response's raw bytes even when they can be recovered from its text.
    """

    transport: Callable[[Request], Response] = field(default_factory=NetworkTransport)
    secrets: Callable[[str], str] = environment_secret
    timeout: float = REQUEST_TIMEOUT_SECONDS
    max_concurrency: int | None = 32
    threads_per_task: int = 4
    wave_depth: int = 5_000
    keep_bytes: bool = False

    def __post_init__(self) -> None:
        for name in ("max_concurrency", "threads_per_task", "wave_depth"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    def send(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        id_column: str = "request_id",
        time_column: str = "sent_at",
    ) -> DataFrame:
        """Send each row's ``request`` and replace it with response columns.

        Each row gets ``elapsed_ms`` and either ``status``, ``headers`` and ``body``, or ``error``.
        ``damaged`` flags bytes that are invalid in the response charset. ``content`` holds the raw
        bytes unless they equal ``body`` encoded as UTF-8. ``masked`` flags a response that echoed
        the secret, which was redacted as described in :mod:`~.replies`.

        If ``id_column`` or ``time_column`` is missing, it is added with a unique id or the UTC send
        time, respectively. The ``partition_by`` columns should identify a row; they distribute rows
        evenly across tasks, so that a large poll or account does not cause skew.

        Every action on the result resends the requests, so jobs use
        :func:`~.exchanges.record_exchanges`, which materializes it once.
        """
        if rows.sparkSession.conf.get("spark.speculation", "false") == "true":
            log.warning(
                "spark.speculation is on, so slow tasks will repeat their requests"
            )
        exchange_schema = StructType.fromDDL(_EXCHANGE_SCHEMA)
        passthrough = [
            name
            for name in rows.columns
            if name not in (REQUEST, CONTEXT, *exchange_schema.names)
        ]
        if CONTEXT not in rows.columns:
            rows = rows.withColumn(CONTEXT, lit(None).cast("boolean"))
        tasks, threads = self._tasks_and_threads(rows.sparkSession)
        outgoing = rows.select(*passthrough, REQUEST, CONTEXT).repartition(
            tasks, *partition_by
        )
        schema = StructType(
            outgoing.schema.fields[: len(passthrough)] + exchange_schema.fields
        )
        # Ids increment from the current time in nanoseconds. Requests take longer than that, so a
        # later send starts above these ids without having to query a table for its maximum id.
        sender = _PartitionSender(
            self, threads, time.time_ns(), tasks, to_arrow_type(exchange_schema)
        )
        metadata_columns = {"_id": id_column, "_time": time_column}
        renames = {
            old: new for old, new in metadata_columns.items() if new not in passthrough
        }
        responses = outgoing.mapInArrow(sender.send_partition, schema)
        return responses.withColumnsRenamed(renames).drop(*metadata_columns)

    def unset_secrets(self, names: DataFrame) -> list[str]:
        """Return the names with no secret on the executors, given a small one-column DataFrame."""

        def is_unset(name: str) -> bool:
            try:
                return not self.secrets(name)
            except LookupError:
                return True

        checked = names.toDF("name").select(
            "name", apply_arrow_udf(is_unset, "name", BooleanType())
        )
        return sorted(name for name, unset in checked.collect() if unset)

    def _tasks_and_threads(self, spark: SparkSession) -> tuple[int, int]:
        if self.max_concurrency is None:
            return spark.sparkContext.defaultParallelism, self.threads_per_task
        threads = min(self.threads_per_task, self.max_concurrency)
        return self.max_concurrency // threads, threads


@dataclass(frozen=True)
class _PartitionSender:
    """Sends one partition's requests on an executor."""

    client: HttpClient
    threads: int
    first_id: int
    tasks: int
    exchange_type: pa.StructType
    credentials: dict[tuple, Credential] = field(default_factory=dict)

    def send_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = self.first_id + TaskContext.get().partitionId()
        with ThreadPoolExecutor(self.threads) as pool:
            map_fn = pool.map if self.threads > 1 else map
            for batch in batches:
                for start in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                    chunk = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                    ids = range(
                        next_id, next_id + chunk.num_rows * self.tasks, self.tasks
                    )
                    next_id = ids.stop
                    # Converting strings and maps via NumPy is ten times faster than `to_pylist`.
                    specs = chunk[REQUEST].to_numpy(zero_copy_only=False)
                    exchanges = list(
                        map_fn(self._exchange, ids, specs, chunk[CONTEXT].to_pylist())
                    )
                    passthrough = chunk.drop_columns([REQUEST, CONTEXT])
                    yield pa.RecordBatch.from_arrays(
                        passthrough.columns
                        + pa.array(exchanges, self.exchange_type).flatten(),
                        passthrough.column_names + self.exchange_type.names,
                    )

    def _exchange(self, request_id: int, spec: dict[str, Any], context: Any) -> tuple:
        sent_at = time.time_ns() // 1_000
        start_time = time.monotonic()
        status = headers = body = error = None
        credential = Credential()
        try:
            if spec.get("obstacle"):
                raise ValueError(spec["obstacle"])
            request_headers = {
                name: value
                for name, value in spec["headers"] or ()
                if value is not None
            }
            if "secret_ref" in spec:
                credential = self._credential(spec)
                request_headers["Authorization"] = credential.header
            timeout = self.client.timeout
            status, body, headers = self.client.transport(
                Request(
                    spec["method"],
                    spec["url"],
                    request_headers,
                    spec["body"],
                    timeout,
                    context,
                )
            )
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        elapsed_ms = int((time.monotonic() - start_time) * 1_000)
        response_values = self._stored(
            spec, credential, Response(status, body, headers), error
        )
        return request_id, sent_at, elapsed_ms, status, *response_values

    def _stored(
        self,
        spec: dict[str, Any],
        credential: Credential,
        response: Response,
        error: str | None,
    ) -> tuple:
        """Decode and redact a response into the exchange columns ``headers`` through ``error``."""
        envelope_key = (
            None
            if response.status in FAILED_FETCH_STATUSES
            else spec.get("envelope_key")
        )
        raw_headers = dict(response.headers or {})
        body = decode_and_redact_body(
            response.body, raw_headers, credential, envelope_key
        )
        text = None if body.damaged and spec.get("strict") else _encode_utf8(body.text)
        content = (
            body.content if self.client.keep_bytes or body.content != text else None
        )
        redacted_headers = {
            name: value and credential.masked(value)
            for name, value in raw_headers.items()
        }
        headers = (
            None
            if response.headers is None
            else [(n, _encode_utf8(v)) for n, v in redacted_headers.items()]
        )
        redacted_error = error and credential.masked(error)
        masked = (
            body.masked or redacted_headers != raw_headers or redacted_error != error
        )
        return (
            headers,
            text,
            content,
            body.damaged,
            masked,
            _encode_utf8(redacted_error),
        )

    def _credential(self, spec: dict[str, Any]) -> Credential:
        """Return the credential, looking up the secret on every request to support rotation."""
        secret = self.client.secrets(spec["secret_ref"])
        auth_args = (spec["user"] or "", secret) if "user" in spec else (secret,)
        if auth_args not in self.credentials:
            factory = Credential.basic if "user" in spec else Credential.bearer
            self.credentials[auth_args] = factory(*auth_args)
        return self.credentials[auth_args]


def _encode_utf8(text: str | None) -> bytes | None:
    return None if text is None else text.encode(errors="replace")
