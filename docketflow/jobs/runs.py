"""Resumable runs that stay open for accounts that cannot post yet.

A run executes in *parts*. The first takes all of the run's records and posts those whose account has
its settings and secrets. The rest are committed to ``deferred_records`` and form the entire input
of the next part, which begins once any of those accounts can post. Every step of a part is written
under the part's label, so rerunning replays completed parts without sending any requests.

The run stores a copy of its deferred records. Resuming it therefore scans only those records, and
still sends them if they have since expired from the input.
"""

import itertools
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from docketflow.jobs.courier import Courier
from docketflow.operators.backlog import summarize_backlog_by_account
from docketflow.protocol import SINK_SETTINGS
from docketflow.sources.outputs import AppendOnlyTable
from docketflow.sources.tables import table_path

_DEFERRED_SCHEMA = (
    "record_id bigint, account_id bigint, polled_at timestamp_ntz, run string"
)


def deferred_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deferred and still-pending records for each run in a job's output folder.

    ``skipped_accounts`` covers only the latest job; this covers every run. Returns one row per
    ``run`` and account: ``deferred_records`` counts the records initially deferred,
    ``waiting_records`` counts those still unsent, and ``waiting_since`` is the poll time of the
    oldest unsent record. To send them, fix the account and rerun the job with the run's name.
    """
    deferred_log = _get_deferred_log(spark, data_dir)
    latest_label_by_run = {
        re.sub(r"-part\d+$", "", label): label for label in deferred_log.labels()
    }
    initially_deferred = deferred_log.read(latest_label_by_run.keys()).withColumn(
        "waits", lit(False)
    )
    still_deferred = deferred_log.read(latest_label_by_run.values()).withColumn(
        "waits", lit(True)
    )
    is_pending = col("waits")
    return (
        initially_deferred.union(still_deferred)
        .groupBy("run", "account_id")
        .agg(
            count_if(~is_pending).alias("deferred_records"),
            count_if(is_pending).alias("waiting_records"),
            F.min(when(is_pending, col("polled_at"))).alias("waiting_since"),
        )
    )


@dataclass(frozen=True)
class Run:
    """A named delivery run that defers each account until it has the ``required`` settings."""

    courier: Courier
    name: str
    required: Sequence[str] = SINK_SETTINGS

    @classmethod
    def numbered(cls, courier: Courier, prefix: str) -> "Run":
        """Return the interrupted or still-open run ``<prefix>-<n>``, or else the next in sequence."""
        deferred_log = _get_deferred_log(courier.spark, courier.out_dir)
        matches = (
            re.fullmatch(rf"{prefix}-(\d+)(-part\d+)?", label)
            for label in deferred_log.labels()
        )
        last_match = next(filter(None, reversed(list(matches))), None)
        if last_match is None:
            return cls(courier, f"{prefix}-1")
        is_finished = deferred_log.read([last_match[0]]).isEmpty()
        return cls(courier, f"{prefix}-{int(last_match[1]) + is_finished}")

    def work_off(
        self,
        records: DataFrame,
        process_batch: Callable[[DataFrame, str], DataFrame],
        accounts: DataFrame | None = None,
        still_due: Callable[[DataFrame], DataFrame] = lambda records: records,
    ) -> DataFrame:
        """Process the records of runnable accounts and report the rest in ``skipped_accounts``.

        ``records`` must have a unique ``record_id``, plus ``account_id`` and ``polled_at``.
        ``process_batch`` takes a batch of records and a label for its writes, and returns one row per
        completed record. The result is the union of those rows across this call's parts and all
        earlier ones. Records that arrive after the first part belong to a later run. ``accounts``,
        if given, must be distinct and are reported even if they have no pending records.
        ``still_due`` runs before each part and may filter out records that no longer need sending.
        """
        deferred_log = _get_deferred_log(self.courier.spark, self.courier.out_dir)
        staging_table = AppendOnlyTable(
            self.courier.spark, f"{deferred_log.path}/_held"
        )
        results, remaining = [], records
        for part in itertools.count(1):
            label = self.name if part == 1 else f"{self.name}-part{part}"
            remaining = still_due(remaining)
            results.append(process_batch(remaining, label))
            # Derive this from the written results, because secret availability can change between restarts.
            unprocessed = remaining.select("record_id", "account_id", "polled_at")
            unprocessed = unprocessed.join(results[-1], "record_id", "left_anti")
            deferred = deferred_log.write(
                unprocessed.withColumn("run", lit(self.name)), label
            )
            if deferred.isEmpty():
                break
            remaining = staging_table.write(
                remaining.join(deferred, "record_id", "left_semi"), label
            )
            if self.courier.runnable(deferred, self.required).isEmpty():
                break
        backlog = summarize_backlog_by_account(deferred)
        if accounts is not None:
            backlog = accounts.join(backlog, "account_id", "full").fillna(
                {"waiting_items": 0}
            )
        self.courier.report_skipped(backlog, self.required)
        return reduce(lambda acc, df: acc.unionByName(df), results)


def _get_deferred_log(spark: SparkSession, out_dir: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, table_path(out_dir, "deferred_records"), _DEFERRED_SCHEMA
    )
