"""Delivery of deferred items that a confirming relay planned but could not send.

The ``outbox`` stores each planned item with its document, so a deferred item can be delivered
without rereading its poll or waiting for the provider to return it again.
"""

from pyspark.sql import DataFrame, SparkSession

from docketflow.functions.statuses import post_outcome
from docketflow.jobs.courier import Courier
from docketflow.jobs.relay import log_rejections
from docketflow.operators.outbox import OUTBOX_SCHEMA, find_unposted_items
from docketflow.operators.receipts import DELIVERY_KEY_COLUMNS
from docketflow.operators.settings import Settings
from docketflow.protocol import SINK_SETTINGS
from docketflow.session import checkpoint
from docketflow.sources.http import HttpClient

_CATCH_UP_SERIES = "catch-up"


def relay_deferred(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Post the deferred items in the output directory for accounts that can now post.

    No polls are read. The latest planned version of each item is attempted once, unless it has
    since been accepted or attempted. Accounts that still cannot post go to ``skipped_accounts``.
    No confirmations are sent, because confirming a case number would also confirm distributions
    that have not been polled yet; a relay confirms an item when the provider returns it again.
    Returns the receipts of all catch-up runs in the output directory.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    post_deferred(courier)
    courier.report_unposted(waiting_items(courier))
    receipt_log = courier.log("receipts")
    receipts = receipt_log.read(
        [
            label
            for label in receipt_log.labels()
            if label.startswith(f"{_CATCH_UP_SERIES}-")
        ]
    )
    outcome = post_outcome().alias("outcome")
    return receipts.select("account_id", "feed", "item_key", "status", outcome)


def post_deferred(courier: Courier) -> None:
    """Resume any interrupted catch-up run, then post the :func:`waiting_items` that can be sent."""
    outbox = courier.log("outbox", OUTBOX_SCHEMA)
    if not outbox.labels():
        return
    while True:
        label = courier.log("rejections").next_label(_CATCH_UP_SERIES)
        sendable = checkpoint(courier.runnable(waiting_items(courier), SINK_SETTINGS))
        if sendable.isEmpty() and label not in courier.log("receipts").labels():
            return
        planned = outbox.read().join(sendable, "record_id", "left_semi")
        documents = planned.drop("action", "servings").dropDuplicates(["record_id"])
        log_rejections(
            courier.post(documents, DELIVERY_KEY_COLUMNS, label), courier, label
        )


def waiting_items(courier: Courier) -> DataFrame:
    """Return pending items via :func:`~.outbox.find_unposted_items`.

    Items from an interrupted batch are excluded, because replaying that batch handles them.
    """
    receipt_log = courier.log("receipts")
    return find_unposted_items(
        courier.log("outbox", OUTBOX_SCHEMA).read(receipt_log.labels()),
        receipt_log.read(),
    )
