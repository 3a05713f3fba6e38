"""Jobs that send the provider confirmations for items the case system has accepted.

Accounts without usable credentials go to ``skipped_accounts``; their confirmations stay pending.
"""

from pyspark.sql import DataFrame, SparkSession

from docketflow.jobs.courier import Courier
from docketflow.operators import acks
from docketflow.operators.receipts import RECEIPT_ORDER
from docketflow.operators.settings import Settings
from docketflow.protocol import DISTRIBUTIONS, MAX_IDS_PER_ACK, PUBLICATIONS, Feed
from docketflow.session import checkpoint
from docketflow.sources.http import HttpClient
from docketflow.sources.tables import read_table


def ack_id_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
    max_ids: int = MAX_IDS_PER_ACK,
) -> DataFrame:
    """Confirm all accepted but unconfirmed publications in batches of IDs, oldest first."""
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    pending = acks.find_unconfirmed_ids(
        read_table(spark, data_dir, "receipts"),
        _read_sent_confirmations(data_dir, courier),
    )
    batches = acks.build_id_confirmations(
        _filter_with_credentials(pending, PUBLICATIONS, courier), RECEIPT_ORDER, max_ids
    )
    sent = courier.confirm(batches)
    return sent.select("account_id", "batch_no", "id_count", "payload", "status")


def ack_case_numbers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Confirm each case number whose distributions are all accepted and not yet confirmed."""
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    pending = acks.find_unconfirmed_cases(
        read_table(spark, data_dir, "receipts"),
        _read_sent_confirmations(data_dir, courier),
    )
    sent = courier.confirm(
        acks.build_case_confirmations(
            _filter_with_credentials(pending, DISTRIBUTIONS, courier)
        )
    )
    return sent.select(
        "account_id", "case_number", "receipts", "last_sent_at", "status"
    )


def _filter_with_credentials(
    pending: DataFrame, feed: Feed, courier: Courier
) -> DataFrame:
    """Filter pending IDs or case numbers to accounts with credentials; report skipped accounts."""
    pending = checkpoint(pending)
    pending_counts = (
        pending.groupBy("account_id")
        .count()
        .withColumnRenamed("count", "waiting_items")
    )
    courier.report_skipped(pending_counts, feed.login_settings)
    return courier.runnable(pending, feed.login_settings)


def _read_sent_confirmations(data_dir: str, courier: Courier) -> DataFrame:
    """Union the stored confirmations with this job's log, so a rerun retries only failures."""
    stored = read_table(courier.spark, data_dir, "acks")
    return courier.log("acks").read().unionByName(stored, allowMissingColumns=True)
