"""Recovery jobs that resume interrupted runs and retry undelivered items."""

import time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from docketflow.functions.columns import case_when
from docketflow.functions.statuses import (
    is_accepted,
    is_permanent_client_error,
    post_outcome,
)
from docketflow.jobs.courier import Courier
from docketflow.jobs.relay import post_records, records_to_documents
from docketflow.jobs.runs import Run
from docketflow.operators.backlog import get_backlog_records
from docketflow.operators.joins import join_lookup
from docketflow.operators.receipts import DELIVERY_KEY_COLUMNS, get_accepted_keys
from docketflow.operators.records import ITEM_KEY_COLUMNS, number_records
from docketflow.operators.settings import Settings
from docketflow.session import checkpoint
from docketflow.sources.http import HttpClient
from docketflow.sources.tables import read_tables

ATTEMPT_HEADER = "X-Delivery-Attempt"


def relay_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Post the records that interrupted runs neither attempted nor intentionally skipped.

    The output ``receipts`` table holds both existing and new receipts. Accounts that cannot post go
    to ``skipped_accounts``, and a later run picks up their records. Returns the posted records.
    """
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    table_names = ("feed_records", "receipts", "skipped_records")
    records, stored_receipts, skipped = read_tables(spark, data_dir, *table_names)
    receipt_log = courier.log("receipts")
    receipt_log.write(
        _anti_join_receipts(stored_receipts, receipt_log.read(), "receipt_id")
    )

    processed = receipt_log.read().unionByName(skipped, allowMissingColumns=True)
    unsent = checkpoint(
        _anti_join_receipts(records, processed, "record_id").dropDuplicates(
            ["record_id"]
        )
    )
    stopped_run_records = join_lookup(
        records, unsent.select("run_id").distinct(), ["run_id"], "left_semi"
    )
    sequence_numbers = number_records(stopped_run_records).select("record_id", "seq")
    receipts = post_records(unsent.join(sequence_numbers, "record_id"), courier)
    courier.report_unposted(unsent)
    outcome = post_outcome().alias("outcome")
    return receipts.select(
        "record_id", "run_id", "account_id", "feed", "seq", "status", outcome
    )


def drain_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    settings: Settings | None = None,
    name: str = "drain",
    max_attempts: int = 5,
    pause_seconds: float = 30.0,
) -> DataFrame:
    """Retry each undelivered item until it is accepted, permanently rejected or out of attempts.

    Each pass posts all remaining items once and commits its receipts, with exponential backoff
    between passes. Rerunning an interrupted drain with the same ``name`` resumes after its last
    completed pass; a new name starts a new drain. Items that still fail go to ``dead_letters``.

    Accounts without a sink URL or token go to ``skipped_accounts`` without consuming an attempt.
    Their items stay pending. Once those accounts can post, rerunning the drain sends any of their
    items that no other job has delivered in the meantime.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    courier = Courier.open(spark, data_dir, out_dir, client, settings)
    records, stored_receipts = read_tables(spark, data_dir, "feed_records", "receipts")
    receipts = (
        courier.log("receipts")
        .read()
        .unionByName(stored_receipts, allowMissingColumns=True)
    )
    is_resumed = name in courier.log("backlog").labels()
    backlog = courier.log("backlog").write(
        records_to_documents(get_backlog_records(records, receipts)), name
    )

    def filter_undelivered(items: DataFrame) -> DataFrame:
        if not is_resumed:
            return items
        return join_lookup(
            items, get_accepted_keys(receipts), DELIVERY_KEY_COLUMNS, "left_anti"
        )

    drain = partial(_drain_backlog, courier, max_attempts, pause_seconds)
    final_receipts = Run(courier, name).work_off(
        backlog, drain, still_due=filter_undelivered
    )
    return final_receipts.selectExpr(
        *ITEM_KEY_COLUMNS,
        "record_id",
        "attempt AS attempts",
        "status AS last_status",
        "outcome",
    )


def _drain_backlog(
    courier: Courier,
    max_attempts: int,
    pause_seconds: float,
    backlog: DataFrame,
    name: str,
) -> DataFrame:
    """Post the backlog with retries; return each completed item's final receipt and ``outcome``."""
    outcome = case_when(
        [(is_accepted(), "delivered"), (is_permanent_client_error(), "rejected")],
        "exhausted",
    )
    committed_labels = set(courier.log("receipts").labels())
    attempt_receipts = []
    remaining = backlog
    for attempt in range(1, max_attempts + 1):
        label = f"{name}-{attempt}"
        if attempt > 1 and label not in committed_labels:
            time.sleep(pause_seconds * 2 ** (attempt - 2))
        documents = remaining.withColumn("attempt", lit(attempt))
        receipts = courier.post(
            documents, ["record_id"], label, {ATTEMPT_HEADER: str(attempt)}
        )
        attempt_receipts.append(receipts.withColumn("outcome", outcome))
        retryable = attempt_receipts[-1].filter("outcome = 'exhausted'")
        if attempt == max_attempts or retryable.isEmpty():
            break
        remaining = backlog.join(retryable, "record_id", "left_semi")

    is_final = (col("outcome") != "exhausted") | (col("attempt") == max_attempts)
    final_receipts = reduce(lambda a, b: a.unionByName(b), attempt_receipts).filter(
        is_final
    )
    courier.log("dead_letters").write(
        final_receipts.filter("outcome != 'delivered'"), name
    )
    return final_receipts


def _anti_join_receipts(df: DataFrame, receipts: DataFrame, join_key: str) -> DataFrame:
    return join_lookup(
        df, receipts.select(join_key).distinct(), [join_key], "left_anti"
    )
