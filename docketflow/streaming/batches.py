"""Replayable micro-batch execution and deduplication across batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from docketflow.functions.times import to_micros
from docketflow.session import checkpoint
from docketflow.sources.files import has_files
from docketflow.sources.outputs import KeyedTable
from docketflow.sources.tables import stream_table


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limit and trigger interval.

    Without an ``interval``, such as ``"5 minutes"``, the query processes the available data and
    stops. Without ``batch_bytes``, each batch reads all available data. That is the cheapest way to
    process a backlog, while a limit reduces the work lost if the query is interrupted.
    """

    batch_bytes: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read a table as a file stream."""
        return stream_table(spark, data_dir, table_name, self.batch_bytes)

    def run(
        self, df: DataFrame, handler: Callable[[DataFrame, str], None], state_dir: str
    ) -> None:
        """Call ``handler`` with each micro-batch and its label, checkpointing to ``state_dir``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs reset if the checkpoint is lost; the new query ID keeps labels unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id[:8]}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        writer.option(
            "checkpointLocation", f"{state_dir}/progress"
        ).start().awaitTermination()


AVAILABLE_NOW = Pace()


def get_time_bounds(df: DataFrame, time_column: str) -> tuple[Column, Column]:
    """Return the min and max of ``time_column`` as microsecond literals, for Parquet pruning."""
    start, end = df.select(
        to_micros(F.min(time_column)), to_micros(F.max(time_column))
    ).first()
    return lit(start).cast("bigint"), lit(end).cast("bigint")


def deduplicate_batch(
    batch_df: DataFrame, label: str, state_dir: str, key: str
) -> DataFrame:
    """Store and return the rows whose integer ``key`` was not seen in an earlier batch.

    Rows that share a key must be exact duplicates. All columns are stored, so keep rows narrow.
    """
    seen_table = KeyedTable(
        batch_df.sparkSession, f"{state_dir}/seen", [key], batch_df.schema
    )
    new_df = batch_df.distinct()
    if has_files(batch_df.sparkSession, seen_table.path):
        new_df = checkpoint(new_df)
        new_df = new_df.join(seen_table.read_matching(new_df), key, "left_anti")
    return seen_table.write(new_df, label)
