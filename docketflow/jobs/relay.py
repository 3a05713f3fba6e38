"""Relay jobs: post polled feed items to the case system and acknowledge them to the provider."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from docketflow.functions.items import id_from_key
from docketflow.functions.statuses import is_rejected, post_outcome
from docketflow.jobs.courier import Courier
from docketflow.jobs.fetching import plan_polls, log_login_failures
from docketflow.jobs.runs import Run
from docketflow.operators import envelopes, outbox
from docketflow.operators.bloom import prefilter_by_keys
from docketflow.operators.documents import with_post_fields
from docketflow.operators.receipts import DELIVERY_KEY_COLUMNS, get_accepted_keys
from docketflow.operators.records import (
    ITEM_KEY_COLUMNS,
    number_polled_items,
    parse_records,
)
from docketflow.operators.settings import Settings
from docketflow.protocol import REQUIRED_SETTINGS, SINK_SETTINGS
from docketflow.session import checkpoint
from docketflow.sources.http import HttpClient
from docketflow.sources.outputs import KeyedTable, get_state_dir
from docketflow.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

_ACCEPTED_SCHEMA = "account_id bigint, item_key string, item_id bigint"


def relay_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
    name: str = "",
) -> DataFrame:
    """Post one document per item in the stored polls and record every response.

    This basic relay does not deduplicate items, retry posts or send acknowledgements. It writes
    ``skipped_accounts``, ``quarantined_polls``, ``receipts`` and ``rejections``. An interrupted run
    resumes on the next call. A run with a ``name`` executes only once, but stays open for the
    accounts that it skipped.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    run = Run(
        courier,
        name or courier.log("rejections").next_label("relay"),
        REQUIRED_SETTINGS,
    )
    polls = read_table(spark, data_dir, "polls")
    exploded_polls = checkpoint(
        outbox.servings(envelopes.deduplicate_polls(polls)).drop("item")
    )
    _quarantine_polls(envelopes.filter_failed_polls(exploded_polls), courier, run.name)

    def post_batch(batch: DataFrame, label: str) -> DataFrame:
        return _post_documents(
            number_polled_items(courier.runnable(batch)), courier, label
        )

    receipts = run.work_off(
        envelopes.filter_item_rows(exploded_polls),
        post_batch,
        polls.select("account_id").distinct(),
    )
    outcome = post_outcome().alias("outcome")
    return receipts.select(
        "poll_id", "pos", "run_id", "feed", "seq", "item_id", "status", outcome
    )


def deliver_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
    name: str = "",
) -> DataFrame:
    """Post one document per stored record, for example to backfill a new case system.

    Accounts without a URL or token go to ``skipped_accounts``, and the run stays open for them:
    calling it again posts only their records. An interrupted run resumes in the same way. A
    completed run with a ``name`` is not repeated; without a name, a new run starts.
    Returns every record that the run has posted so far.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    run = Run(courier, name) if name else Run.numbered(courier, "delivery")
    records = read_table(spark, data_dir, "feed_records").dropDuplicates(["record_id"])
    receipts = run.work_off(
        records, lambda batch, label: post_records(batch, courier, label)
    )
    return receipts.select(
        "record_id",
        "account_id",
        "feed",
        "item_key",
        "status",
        post_outcome().alias("outcome"),
    )


def relay_and_confirm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Post each undelivered item in the stored polls once, then acknowledge the delivered items.

    An item counts as delivered if it has a 2xx receipt in the data folder or in this job's output.
    Items of accounts that cannot post are deferred to a later run and counted in ``skipped_accounts``.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    polls, receipt_history = read_tables(spark, data_dir, "polls", "receipts")
    label = uuid.uuid4().hex
    outcomes = relay_undelivered(
        envelopes.deduplicate_polls(polls), courier, receipt_history, label
    )
    courier.report_unposted(
        courier.log("outbox").read([label]).filter(outbox.is_deferred())
    )
    return outcomes


def relay_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run one full cycle: poll every account's live feeds, post new items and acknowledge them.

    Run it on a schedule with the same ``out_dir``, whose receipts track delivery state between runs.
    Accounts that lack a setting or a secret are not polled, and go to ``skipped_accounts``.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    return poll_and_relay(plan_polls(read_table(spark, data_dir, "accounts")), courier)


def poll_and_relay(due_polls: DataFrame, courier: Courier) -> DataFrame:
    """Execute the due polls for runnable accounts and relay their undelivered items."""
    courier.report_skipped(due_polls.select("account_id").distinct())
    polls = courier.poll(courier.runnable(due_polls))
    log_login_failures(polls, courier)
    return relay_undelivered(polls, courier)


def relay_undelivered(
    polls: DataFrame,
    courier: Courier,
    receipt_history: DataFrame | None = None,
    label: str | None = None,
) -> DataFrame:
    """Post the first occurrence of each item without a 2xx receipt, then acknowledge delivered items.

    ``polls`` must be deduplicated. Failed polls and items without an id are quarantined, and every
    occurrence that will not be posted goes to ``skipped_records``. Receipts are written before any
    acknowledgement is sent. A previously accepted item is acknowledged again, because redelivery
    means that its acknowledgement was lost. An unaccepted distribution blocks the acknowledgement of
    every case number under which it appeared. Calling again with the same ``label`` resumes after
    the last completed step.

    Returns one row per item with ``action``, ``status`` and ``confirmed``, which indicates that an
    acknowledgement was sent; the provider's responses are in ``acks``. The action is ``sent``,
    ``skipped`` if the item was already accepted, or ``deferred`` if its account cannot post. A
    deferred item is not acknowledged, so the provider redelivers it.
    """
    label = label or uuid.uuid4().hex
    exploded_polls = checkpoint(outbox.servings(polls))
    occurrences = envelopes.filter_item_rows(exploded_polls)
    _quarantine_polls(envelopes.filter_failed_polls(exploded_polls), courier, label)
    courier.log("quarantined_items").write(
        outbox.filter_unidentified_items(occurrences), label
    )

    first_occurrences = outbox.get_first_occurrences(
        occurrences, _get_delivered_keys(occurrences, courier, receipt_history)
    )
    validated_items = courier.settings.with_faults(
        first_occurrences, SINK_SETTINGS, courier.has_secret
    )
    planned_items = outbox.defer_unsendable(validated_items).select(
        *first_occurrences.columns
    )
    items = courier.log("outbox").write(planned_items, label)
    courier.log("skipped_records").write(
        outbox.skipped_records(occurrences, items), label
    )
    items_to_post = items.filter("action = 'sent'").drop("action", "servings")
    receipts = courier.post(items_to_post, DELIVERY_KEY_COLUMNS, label)
    log_rejections(receipts, courier, label)

    outcomes = courier.log("item_outcomes").write(
        outbox.resolve_outcomes(items, receipts, occurrences), label
    )
    courier.confirm(outbox.confirmations(outcomes), label)
    return outcomes.select(*ITEM_KEY_COLUMNS, "action", "status", "confirmed")


def records_to_documents(records: DataFrame) -> DataFrame:
    """Convert stored records to rows that :meth:`Courier.post` can send."""
    return with_post_fields(parse_records(records)).drop("item", "item_json")


def post_records(
    records: DataFrame, courier: Courier, label: str | None = None
) -> DataFrame:
    """Post one document per record and log rejections. ``records`` must be deduplicated."""
    return _post_documents(records_to_documents(records), courier, label)


def log_rejections(
    receipts: DataFrame, courier: Courier, label: str | None = None
) -> None:
    """Append rejected posts and their full responses to the ``rejections`` error log."""
    courier.log("rejections").write(receipts.filter(is_rejected()), label)


def _post_documents(
    documents: DataFrame, courier: Courier, label: str | None
) -> DataFrame:
    receipts = courier.post(documents, ["record_id"], label)
    log_rejections(receipts, courier, label)
    return receipts


def _quarantine_polls(failed_polls: DataFrame, courier: Courier, label: str) -> None:
    quarantine = courier.log("quarantined_polls")
    if count := quarantine.write(failed_polls, label).count():
        log.warning(
            "%d polls failed or were unreadable; they are in %s", count, quarantine.path
        )


def _get_delivered_keys(
    occurrences: DataFrame, courier: Courier, receipt_history: DataFrame | None
) -> DataFrame:
    """Return keys with a 2xx receipt, including every such key in ``occurrences``.

    The relay's own receipts are looked up in a compact index, which is refreshed first.
    """
    path = get_state_dir(courier.out_dir, "accepted_items")
    accepted_index = KeyedTable(
        courier.spark, path, [*DELIVERY_KEY_COLUMNS, "item_id"], _ACCEPTED_SCHEMA
    )
    accepted_index.follow(
        courier.log("receipts"),
        lambda batch: get_accepted_keys(batch).withColumn("item_id", id_from_key()),
    )
    indexed_keys = accepted_index.read_matching(occurrences).select(
        *DELIVERY_KEY_COLUMNS
    )
    if receipt_history is None:
        return indexed_keys
    return indexed_keys.union(
        get_accepted_keys(
            prefilter_by_keys(receipt_history, occurrences, DELIVERY_KEY_COLUMNS)
        )
    ).distinct()
