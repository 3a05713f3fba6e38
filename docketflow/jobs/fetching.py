"""Jobs that poll the feeds and download pages or documents."""

import time
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, octet_length, sha2

from docketflow.functions.columns import is_non_empty
from docketflow.functions.items import in_feed, item_text
from docketflow.functions.statuses import fetch_outcome
from docketflow.functions.urls import resolve_url
from docketflow.jobs.courier import Courier
from docketflow.operators.envelopes import explode_items, is_failed_poll, with_outcome
from docketflow.operators.polling import expand_account_feeds
from docketflow.operators.settings import Settings
from docketflow.protocol import FEEDS, LOGIN_SETTINGS, Feed
from docketflow.sources.archive import archive_captures
from docketflow.sources.exchanges import record_exchanges
from docketflow.sources.http import REQUEST, HttpClient, response_bytes, request
from docketflow.sources.outputs import AppendOnlyTable
from docketflow.sources.tables import read_table, table_path


def plan_polls(accounts: DataFrame) -> DataFrame:
    """Plan one poll per account and feed, using the current epoch microseconds as ``run_id``."""
    return expand_account_feeds(accounts).withColumn(
        "run_id", lit(time.time_ns() // 1_000)
    )


def scan_feed(due_polls: DataFrame, feed: Feed, courier: Courier) -> DataFrame:
    """Run the due polls for one feed, persist the responses and return each poll's outcome.

    Accounts without credentials for the feed are skipped, and authentication failures are appended
    to ``refused_accounts``. A poll that ``failed`` for any reason has no items.
    """
    polls = courier.poll(_filter_with_credentials(due_polls, feed, courier))
    log_login_failures(polls, courier)
    return with_outcome(polls).select(
        "poll_id",
        "account_id",
        "feed",
        "status",
        is_failed_poll().alias("failed"),
        (col("outcome") == "unauthorized").alias("unauthorized"),
        "item_count",
    )


def scan_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Poll both feeds once for every account and persist the responses without relaying them.

    A feed without usable credentials is not polled, and its account goes to ``skipped_accounts``.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    accounts = read_table(spark, data_dir, "accounts")
    courier.report_skipped(accounts.select("account_id"), LOGIN_SETTINGS)
    due_polls = plan_polls(accounts)
    publications, distributions = (
        scan_feed(due_polls, feed, courier) for feed in FEEDS
    )
    return publications.unionByName(distributions)


def scan_feed_bytes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Poll both feeds for every account, persist the raw response bytes and return the items.

    A feed without usable credentials is not polled, and its account goes to ``skipped_accounts``.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    accounts = read_table(spark, data_dir, "accounts")
    courier.report_skipped(accounts.select("account_id"), LOGIN_SETTINGS)
    return scan_items(plan_polls(accounts), courier)


def scan_items(due_polls: DataFrame, courier: Courier) -> DataFrame:
    """Run the due polls, persist each response as raw bytes and text, and return the parsed items.

    An invalid byte corrupts one character without dropping the item. Returns ``poll_id``, ``pos``,
    ``item_id`` and ``item_text`` for every item, plus ``reply_damaged``, which flags responses with
    invalid bytes. The original bytes remain available in the ``content`` column of ``polls``.
    """
    client = replace(courier.client, keep_bytes=True)
    raw_courier = Courier(courier.spark, courier.out_dir, courier.settings, client)
    publications, distributions = (
        _filter_with_credentials(due_polls, feed, courier) for feed in FEEDS
    )
    polls = raw_courier.poll(publications.unionByName(distributions))
    log_login_failures(polls, courier)
    text = item_text().alias("item_text")
    has_invalid_bytes = col("damaged").alias("reply_damaged")
    return explode_items(polls).select(
        "poll_id", "pos", "item_id", text, has_invalid_bytes
    )


def log_login_failures(polls: DataFrame, courier: Courier) -> None:
    """Log authentication failures (HTTP 401) per account and feed to ``refused_accounts``."""
    auth_failures = (
        polls.filter("status = 401")
        .groupBy("account_id", "feed")
        .agg(
            count("*").alias("refused_polls"),
            F.max("polled_at").alias("last_refused_at"),
        )
    )
    courier.log("refused_accounts").write(auth_failures)


def fetch_urls(
    rows: DataFrame,
    key: str,
    path: str,
    client: HttpClient,
    headers: Mapping[str, str] | Column | None = None,
) -> DataFrame:
    """GET each row's ``url``, append the responses to the log at ``path`` and return their metadata.

    Bodies are stored regardless of status. The result has ``key``, ``url``, ``status``, ``outcome``
    and the size and SHA-256 of the body. If a call is interrupted, the next call resumes it.
    """
    audit_columns = {"id_column": "doc_id", "time_column": "fetched_at"}
    responses = _download(rows, key, path, client, headers, **audit_columns)
    return responses.select(
        key,
        "url",
        "status",
        fetch_outcome().alias("outcome"),
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def download_to_archive(
    downloads: DataFrame, out_dir: str, client: HttpClient
) -> DataFrame:
    """GET each row's ``url`` and append the raw response bytes to ``response_archive``.

    ``downloads`` must also have ``capture_id``, ``account_id``, ``file_name`` and ``saved_at``.
    Responses are archived regardless of status, with ``text`` set if the bytes are valid in their
    charset. A request with no response is recorded only in the ``downloads`` log, with its error.
    Returns each download with the archived response's status, size, SHA-256 and character count.
    """
    id_columns = ["capture_id", "account_id", "file_name"]
    exchanges = _download(
        downloads, "capture_id", table_path(out_dir, "downloads"), client
    )
    responses = exchanges.filter("status IS NOT NULL").select(
        *id_columns,
        "saved_at",
        "status",
        response_bytes().alias("content"),
        col("body").alias("text"),
        "request_id",
    )
    archive = archive_captures(
        responses, table_path(out_dir, "response_archive"), ["request_id"]
    )
    text_chars = length("text").cast("bigint").alias("text_chars")
    archived = archive.select(
        "request_id", "status", "size_bytes", "sha256", text_chars
    )
    return (
        exchanges.select(*id_columns, "request_id")
        .join(archived, "request_id", "left")
        .drop("request_id")
    )


def download_api_descriptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Download the API description of every account's case system into ``api_docs``."""
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    url_settings = ["sink_url", "api_description_path"]
    accounts = read_table(spark, data_dir, "accounts").select("account_id")
    configured_accounts = courier.settings.attach(accounts, url_settings).filter(
        is_non_empty("sink_url")
    )
    urls = configured_accounts.select(
        "account_id", resolve_url(*url_settings).alias("url")
    )
    return fetch_urls(
        urls, "account_id", table_path(courier.out_dir, "api_docs"), courier.client
    )


def _filter_with_credentials(
    due_polls: DataFrame, feed: Feed, courier: Courier
) -> DataFrame:
    return courier.runnable(due_polls.filter(in_feed(feed)), feed.login_settings)


def _download(
    rows: DataFrame,
    key: str,
    path: str,
    client: HttpClient,
    headers: Mapping[str, str] | Column | None = None,
    **audit_columns: str,
) -> DataFrame:
    log = AppendOnlyTable(rows.sparkSession, path)
    requests = rows.withColumn(
        REQUEST, request("GET", col("url"), headers, strict=True)
    )
    return record_exchanges(
        requests, client, log, [key], log.next_label("download"), **audit_columns
    )
