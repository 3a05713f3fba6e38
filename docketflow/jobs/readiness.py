"""Readiness check that reports which accounts the relay would skip. No requests are sent."""

from pyspark.sql import DataFrame, SparkSession

from docketflow.jobs.courier import Courier
from docketflow.operators.backlog import (
    get_undelivered_items,
    summarize_backlog_by_account,
)
from docketflow.operators.joins import join_lookup
from docketflow.operators.settings import SECRET_SETTINGS, Settings, is_declared
from docketflow.plans import sql
from docketflow.protocol import REQUIRED_SETTINGS
from docketflow.session import checkpoint
from docketflow.sources.http import HttpClient
from docketflow.sources.tables import read_tables


def skipped_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write the accounts that cannot be relayed to ``skipped_accounts``, with reasons and backlog.

    An account is listed, regardless of traffic, if it has ``missing_settings`` or settings that
    reference ``unset_secrets``. Both columns contain setting names, never values. ``waiting_items``
    counts the account's polled items with no accepted receipt in the stored history or the output
    directory, and ``waiting_since`` is the earliest poll time of those items.

    Secrets are resolved on the executors through ``client``, which the CLI always passes. Without
    a client, they are checked against the account's ``secret_names`` in ``deployments``, so the
    report can also run in environments with no access to secrets.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    table_names = ("accounts", "deployments", "feed_records", "receipts")
    accounts, deployments, records, stored_receipts = read_tables(
        spark, data_dir, *table_names
    )
    declared_secrets = deployments.select("account_id", "secret_names")
    account_secrets = accounts.select("account_id").join(
        declared_secrets, "account_id", "left"
    )
    has_secret = is_declared if client is None else courier.has_secret
    skipped = checkpoint(
        courier.settings.unrunnable(account_secrets, REQUIRED_SETTINGS, has_secret)
    )

    def filter_to_skipped_accounts(df: DataFrame) -> DataFrame:
        return join_lookup(
            df, skipped.select("account_id"), ["account_id"], "left_semi"
        )

    receipts = (
        courier.log("receipts")
        .read()
        .unionByName(stored_receipts, allowMissingColumns=True)
    )
    backlog = summarize_backlog_by_account(
        get_undelivered_items(
            filter_to_skipped_accounts(records), filter_to_skipped_accounts(receipts)
        )
    )
    report = skipped.join(backlog, "account_id", "left").fillna({"waiting_items": 0})
    return courier.publish_skipped(report)


_MISSING_SETTINGS_EXPR = ", ".join(
    f"if({name} != '', NULL, '{name}')" for name in REQUIRED_SETTINGS
)
_UNSET_SECRETS_EXPR = ", ".join(
    f"if({name} != '' AND NOT coalesce(list_contains(secret_names, {name}), false), '{name}', NULL)"
    for name in SECRET_SETTINGS
)

SKIPPED_ACCOUNTS_SQL = f"""
WITH waiting AS (
    SELECT account_id, count(DISTINCT item_key) AS items, min(polled_at) AS waiting_since
    FROM {sql.RECORDS}
    ANTI JOIN (SELECT * FROM receipts WHERE {sql.ACCEPTED}) USING (account_id, item_key)
    WHERE item_id IS NOT NULL GROUP BY account_id)
SELECT account_id, concat_ws(', ', {_MISSING_SETTINGS_EXPR}) AS missing_settings,
    concat_ws(', ', {_UNSET_SECRETS_EXPR}) AS unset_secrets, coalesce(items, 0) AS waiting_items, waiting_since
FROM accounts LEFT JOIN deployments USING (account_id) LEFT JOIN waiting USING (account_id)
WHERE missing_settings != '' OR unset_secrets != ''"""
