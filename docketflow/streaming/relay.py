"""Streaming relay job over incoming polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, max_by

from docketflow.functions.statuses import is_accepted
from docketflow.jobs.courier import Courier
from docketflow.jobs.deferred import post_deferred, waiting_items
from docketflow.jobs.relay import relay_undelivered
from docketflow.operators.envelopes import deduplicate_polls
from docketflow.operators.outbox import OUTBOX_SCHEMA, is_deferred
from docketflow.operators.receipts import DELIVERY_KEY_COLUMNS
from docketflow.operators.records import ITEM_KEY_COLUMNS
from docketflow.operators.settings import Settings
from docketflow.sources.http import HttpClient
from docketflow.sources.outputs import get_state_dir
from docketflow.streaming.batches import AVAILABLE_NOW, Pace, deduplicate_batch


def relay_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Post and acknowledge undelivered items from incoming polls. The stream is safe to restart.

    Accepted items are never reposted; failed items are retried when they appear in a later batch.
    Failed polls go to ``quarantined_polls``. If an account cannot post, its items are deferred:
    neither attempted nor acknowledged. Once the account is fixed, they are posted first on the next
    start, whether or not they are served again. ``skipped_accounts`` counts the latest batch's
    deferred items while the stream runs, and all pending ones when it ends. Returns each item's
    serving count, attempt count and latest status.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    state_dir = get_state_dir(courier.out_dir, "relay")
    outbox_table = courier.log("outbox", OUTBOX_SCHEMA)

    def relay_batch(batch: DataFrame, batch_label: str) -> None:
        new_poll_ids = deduplicate_batch(
            batch.select("poll_id"), batch_label, state_dir, "poll_id"
        )
        polls = deduplicate_polls(batch.join(new_poll_ids, "poll_id", "left_semi"))
        relay_undelivered(polls, courier, label=batch_label)
        if pace.interval:
            courier.report_unposted(
                outbox_table.read([batch_label]).filter(is_deferred())
            )

    post_deferred(courier)
    pace.run(pace.read(spark, data_dir, "polls"), relay_batch, state_dir)
    courier.report_unposted(waiting_items(courier))
    return _get_delivery_progress(outbox_table.read(), courier)


def _get_delivery_progress(outbox: DataFrame, courier: Courier) -> DataFrame:
    serving_counts = outbox.groupBy(*ITEM_KEY_COLUMNS, "item_key").agg(
        F.sum("servings").alias("servings")
    )
    receipts = courier.log("receipts").read()
    delivery_stats = receipts.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        max_by("status", "receipt_id").alias("status"),
        count_if(is_accepted()).alias("accepted"),
        count("*").alias("attempts"),
    )
    items = serving_counts.join(delivery_stats, DELIVERY_KEY_COLUMNS, "left").fillna(
        {"accepted": 0, "attempts": 0}
    )
    return items.select(*ITEM_KEY_COLUMNS, "servings", "status", "accepted", "attempts")
