"""Daily record volume forecasts for each feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
)

from docketflow.sources.tables import read_table


def compute_daily_volume(records: DataFrame) -> DataFrame:
    """Count records per feed and ``day`` as ``actual``, zero-filled over the table's date range."""
    day = to_date("polled_at")
    calendar = records.select(sequence(F.min(day), F.max(day))).scalar()
    return (
        records.select("record_id", "feed", day.alias("day"))
        .distinct()
        .groupBy("feed", "day")
        .count()
        .groupBy("feed")
        .agg(map_from_entries(collect_list(struct("day", "count"))).alias("per_day"))
        .withColumn("calendar", calendar)
        .select("feed", "per_day", explode("calendar").alias("day"))
        .selectExpr(
            "feed", "day", "coalesce(try_element_at(per_day, day), 0) AS actual"
        )
    )


def forecast_last_days(
    volume: DataFrame, days: int = 14, half_life_days: int = 90
) -> DataFrame:
    """Forecast the last ``days`` of :func:`compute_daily_volume` from the preceding history.

    Court activity has weekly seasonality, so each forecast is the exponentially weighted mean of
    earlier days with the same weekday. A weekday without history falls back to the weighted mean
    of all earlier days. Each window partition holds only one row per day.
    """
    feed_window = Window.partitionBy("feed")
    weekday_window = Window.partitionBy("feed", weekday("day"))
    age = col("age")
    weight = when(age >= days, F.pow(lit(0.5), age / half_life_days))
    weighted_means = [
        try_divide(
            F.sum(weight * col("actual")).over(window), F.sum(weight).over(window)
        )
        for window in (weekday_window, feed_window)
    ]
    return (
        volume.withColumn("age", datediff(F.max("day").over(feed_window), "day"))
        .withColumn("forecast", coalesce(*weighted_means, lit(0.0)))
        .filter(age < days)
        .selectExpr("feed", "day AS forecast_day", "actual", "forecast")
    )


def forecast_feed_volume(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Return each feed's forecast and actual daily record counts for the last ``days`` days."""
    return forecast_last_days(
        compute_daily_volume(read_table(spark, data_dir, "feed_records")), days
    )
