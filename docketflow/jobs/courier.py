"""The relay's poll, delivery and confirmation requests, each written to its own log when sent."""

import logging
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, ltrim, octet_length, rtrim, when

from docketflow.functions.columns import is_non_empty
from docketflow.functions.items import value_by_feed
from docketflow.operators.backlog import summarize_backlog_by_account
from docketflow.operators.settings import Settings
from docketflow.protocol import FEEDS, REQUIRED_SETTINGS, SINK_SETTINGS
from docketflow.session import resolve_output_dir
from docketflow.sources.exchanges import record_exchanges
from docketflow.sources.http import REQUEST, Auth, HttpClient, request
from docketflow.sources.outputs import AppendOnlyTable, publish_snapshot
from docketflow.sources.tables import SCHEMAS, table_path

logger = logging.getLogger(__name__)

IDEMPOTENCY_HEADER = "Idempotency-Key"

_JSON_HEADERS = {"Content-Type": "application/json", "Accept": "application/json"}
_SKIPPED_ACCOUNT_COLUMNS = {
    "account_id": "bigint",
    "missing_settings": "string",
    "unset_secrets": "string",
    "waiting_items": "bigint",
    "waiting_since": "timestamp_ntz",
}


class Courier:
    """Polls feeds, posts documents and sends confirmations for multiple accounts.

    Each request method logs its HTTP exchanges in ``out_dir`` and returns the persisted rows, so
    evaluating a result never resends a request. A call whose ``label`` is already in the log sends
    nothing. Extra input columns are preserved. A task retried after executor loss does resend its
    requests; the idempotency key lets the case system detect the duplicate posts.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, settings: Settings, client: HttpClient
    ):
        self.spark = spark
        self.out_dir = out_dir
        self.settings = settings
        self.client = client

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        client: HttpClient | None,
        settings: Settings | None,
    ) -> "Courier":
        """Create a courier, defaulting to a real HTTP client and the settings in ``data_dir``."""
        settings = settings or Settings.read(spark, data_dir)
        return cls(
            spark, resolve_output_dir(spark, out_dir), settings, client or HttpClient()
        )

    @cached_property
    def unset_secrets(self) -> list[str]:
        """Configured secret names that the executors cannot resolve, cached on first access."""
        unset = self.client.unset_secrets(self.settings.secret_names(self.spark))
        if non_empty_names := [name for name in unset if name]:
            logger.warning(
                "passing over the accounts whose secrets are not set: %s",
                non_empty_names,
            )
        return unset

    def has_secret(self, secret_name: Column) -> Column:
        """Return whether the executors can resolve a secret name referenced in the settings."""
        return ~secret_name.isin(*self.unset_secrets)

    def runnable(
        self, df: DataFrame, required: Sequence[str] = REQUIRED_SETTINGS
    ) -> DataFrame:
        """Filter to accounts that have the required settings and the secrets they reference."""
        return self.settings.runnable(df, required, self.has_secret)

    def report_skipped(
        self, accounts: DataFrame, required: Sequence[str] = REQUIRED_SETTINGS
    ) -> None:
        """Write accounts that cannot run to ``skipped_accounts``. ``accounts`` must be distinct."""
        self.publish_skipped(
            self.settings.unrunnable(accounts, required, self.has_secret)
        )

    def report_unposted(self, pending: DataFrame) -> None:
        """Call :meth:`report_skipped` for accounts that cannot post these items or records."""
        self.report_skipped(summarize_backlog_by_account(pending), SINK_SETTINGS)

    def publish_skipped(self, accounts: DataFrame) -> DataFrame:
        """Overwrite ``skipped_accounts``. Backlog columns are null if the job did not read items."""
        columns = (
            (col(name) if name in accounts.columns else lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in _SKIPPED_ACCOUNT_COLUMNS.items()
        )
        return publish_snapshot(
            accounts.select(*columns), table_path(self.out_dir, "skipped_accounts")
        )

    def log(self, name: str, schema: str | None = None) -> AppendOnlyTable:
        """Return the append-only log table ``name`` in the output directory."""
        return AppendOnlyTable(
            self.spark, table_path(self.out_dir, name), schema or SCHEMAS.get(name)
        )

    def poll(self, due_polls: DataFrame, label: str | None = None) -> DataFrame:
        """GET the ``feed`` for each row's ``account_id`` and append the responses to ``polls``.

        Rows must also have a ``run_id``. ``poll_id`` and ``polled_at`` default to the request's ID
        and timestamp. Response items are stored unredacted, even if they contain the password, and
        an invalid byte corrupts only the character it belongs to.
        """
        due_polls = due_polls.withColumn(
            "envelope_key", value_by_feed(lambda feed: feed.envelope_key)
        )
        headers = {"Accept": "application/json"}
        envelope_key = col("envelope_key")
        requests = self._to_provider(
            due_polls, "GET", "poll_path", headers, envelope_key=envelope_key
        )
        key_columns = (
            ["poll_id"]
            if "poll_id" in due_polls.columns
            else ["run_id", "account_id", "feed"]
        )
        audit_columns = {"id_column": "poll_id", "time_column": "polled_at"}
        return record_exchanges(
            requests,
            self.client,
            self.log("polls"),
            key_columns,
            label,
            **audit_columns,
        )

    def post(
        self,
        documents: DataFrame,
        key_columns: Sequence[str],
        label: str | None = None,
        headers: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """POST each row's ``payload`` to its account's case system and append to ``receipts``.

        ``key_columns`` uniquely identify each row. Rows whose account has no sink URL or token are
        skipped without a receipt, so they remain unsent and do not count as attempts.
        """
        headers = {
            **_JSON_HEADERS,
            IDEMPOTENCY_HEADER: col("item_key"),
            **(headers or {}),
        }
        auth = Auth(col("sink_token_ref"))
        request_columns = {
            REQUEST: request("POST", col("sink_url"), headers, col("payload"), auth),
            "request_bytes": octet_length("payload"),
        }
        with_settings = self.settings.attach(documents, SINK_SETTINGS)
        requests = with_settings.withColumns(request_columns).drop(
            "payload", *SINK_SETTINGS
        )
        url = col(REQUEST)["url"]
        token_name = col(REQUEST)["secret_ref"]
        is_sendable = (
            is_non_empty(url) & is_non_empty(token_name) & self.has_secret(token_name)
        )
        log = self.log("receipts")
        audit_columns = {"id_column": "receipt_id"}
        return record_exchanges(
            requests, self.client, log, key_columns, label, is_sendable, **audit_columns
        )

    def confirm(self, confirmations: DataFrame, label: str | None = None) -> DataFrame:
        """POST each row's ``payload`` to the provider of its ``feed`` and append to ``acks``."""
        requests = self._to_provider(
            confirmations, "POST", "confirm_path", _JSON_HEADERS, col("payload")
        )
        log = self.log("acks")
        key_columns = ["account_id", "payload"]
        return record_exchanges(
            requests, self.client, log, key_columns, label, id_column="ack_id"
        )

    def _to_provider(
        self,
        df: DataFrame,
        method: str,
        path_setting: str,
        headers: Mapping[str, str],
        body: Column | None = None,
        envelope_key: Column | None = None,
    ) -> DataFrame:
        """Add a request column built from the ``path_setting`` and credentials of each row's feed."""

        def get_feed_setting(setting: str) -> Column:
            return value_by_feed(lambda feed: col(f"{feed.prefix}_{setting}"))

        feed_settings = (path_setting, "user", "secret_ref")
        setting_names = [
            "provider_url",
            *(f"{feed.prefix}_{name}" for feed in FEEDS for name in feed_settings),
        ]
        slash = lit("/")
        url = concat(
            rtrim("provider_url", slash),
            slash,
            ltrim(get_feed_setting(path_setting), slash),
        )
        auth = Auth(get_feed_setting("secret_ref"), get_feed_setting("user"))
        config_error = when(
            ~is_non_empty("provider_url"), "the setting provider_url is missing"
        )
        request_column = request(
            method, url, headers, body, auth, config_error, envelope_key
        )
        return (
            self.settings.attach(df, setting_names)
            .withColumn(REQUEST, request_column)
            .drop(*setting_names)
        )
