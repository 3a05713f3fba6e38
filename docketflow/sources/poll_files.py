"""Ingestion of poll logs from JSON Lines files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    from_json,
    isnull,
    to_date,
    when,
)

from docketflow.functions.columns import evaluate_once, case_when
from docketflow.protocol import FEEDS
from docketflow.session import checkpoint
from docketflow.sources.outputs import append_new, publish_snapshot
from docketflow.sources.tables import SCHEMAS, table_path

_REQUIRED_FIELDS = (
    "poll_id",
    "run_id",
    "account_id",
    "feed",
    "envelope_key",
    "polled_at",
)


def read_poll_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each line with its ``file_name``, parsed ``poll`` and any rejection reason (``damage``).

    Files are read as text rather than JSON so that every invalid record retains its raw line.
    """
    parsed_poll = from_json(
        "line",
        f"{SCHEMAS['polls']}, unparsed string",
        {"columnNameOfCorruptRecord": "unparsed"},
    )
    rejection_reason = case_when(
        [
            (expr("poll IS NULL OR poll.unparsed IS NOT NULL"), "unreadable"),
            *((isnull(f"poll.{name}"), f"no_{name}") for name in _REQUIRED_FIELDS),
            (~col("poll.feed").isin(*(feed.name for feed in FEEDS)), "unknown_feed"),
        ]
    )
    return (
        spark.read.text(landing_dir, recursiveFileLookup=True)
        .selectExpr("_metadata.file_path AS file_name", "value AS line")
        .withColumn("poll", evaluate_once(parsed_poll))
        .withColumns(
            {"damage": rejection_reason, "poll": col("poll").dropFields("unparsed")}
        )
    )


def load_poll_files(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Append landed polls to a table partitioned by feed and day, and return the table.

    Invalid lines are quarantined in ``damaged_lines``, and ``load_report`` counts every input line
    as a unique poll, a duplicate or invalid. Reloading the same files appends no rows.
    """
    lines_df = read_poll_lines(spark, landing_dir)
    validation_df = checkpoint(
        lines_df.selectExpr(
            "file_name",
            "if(damage IS NULL, NULL, line) AS line",
            "damage",
            "poll.poll_id",
        )
    )
    invalid_df = validation_df.filter("damage IS NOT NULL").drop("poll_id")
    append_new(invalid_df, table_path(out_dir, "damaged_lines"), ["file_name", "line"])
    publish_snapshot(_line_counts(validation_df), table_path(out_dir, "load_report"))
    polls_df = (
        lines_df.filter("damage IS NULL")
        .select("poll.*")
        .dropDuplicates(["poll_id"])
        .withColumn("day", to_date("polled_at"))
    )
    return append_new(
        polls_df, table_path(out_dir, "polls"), ["poll_id"], ["feed", "day"]
    ).drop("day")


def _line_counts(validation_df: DataFrame) -> DataFrame:
    valid_poll_id = when(isnull("damage"), col("poll_id"))
    return validation_df.agg(
        count("*").alias("lines"),
        count_distinct(valid_poll_id).alias("polls"),
        (count(valid_poll_id) - count_distinct(valid_poll_id)).alias("repeats"),
        count("damage").alias("damaged"),
    )
