"""Failure probability model for posts, using only features available before sending."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_sub,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    log2,
    to_date,
    weekday,
)

from docketflow.functions.columns import case_when, is_non_empty
from docketflow.functions.items import case_digits
from docketflow.functions.statuses import post_failed
from docketflow.operators.receipts import deduplicate_receipts
from docketflow.session import checkpoint, resolve_output_dir
from docketflow.sources.tables import read_table

_PRE_SEND_COLUMNS = ["account_id", "feed", "case_number", "request_bytes", "sent_at"]


def train_failure_model(posts: DataFrame) -> PipelineModel:
    """Fit a logistic regression on posts, using ``failed`` as the label.

    All features are categorical, so posts are pre-aggregated by feature combination. Training uses
    those count-weighted rows, whose number does not grow with traffic. If only one class is present
    the model predicts the observed failure rate; with no training data it predicts 0.5.
    """
    features = _categorical_features()
    counts = checkpoint(
        posts.withColumns(features).groupBy(*features, "failed").count()
    )
    failure_rate = counts.selectExpr("sum(if(failed, count, 0)) / sum(count)").first()[
        0
    ]
    if failure_rate in (None, 0, 1):
        constant = f"double({0.5 if failure_rate is None else failure_rate}) AS failure_probability"
        return PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {constant} FROM __THIS__")]
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 15
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.001, standardization=False, tol=1e-4, maxIter=30
    )
    training_data = hasher.transform(counts).withColumn(
        "label", col("failed").cast("double")
    )
    return PipelineModel([hasher, regression.fit(training_data)])


def score_failure_risk(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``failure_probability`` to each post, including for accounts unseen in training."""
    scored = model.transform(posts.withColumns(_categorical_features()))
    if "failure_probability" not in scored.columns:
        scored = scored.withColumn(
            "failure_probability", vector_to_array(col("probability"))[1]
        )
    return scored.select(*posts.columns, "failure_probability")


def predict_delivery_failure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_days: int = 21,
) -> DataFrame:
    """Train and save ``failure_model`` on older receipts, then reload it to score the holdout."""
    receipts = read_table(spark, data_dir, "receipts")
    posts = deduplicate_receipts(
        receipts, *_PRE_SEND_COLUMNS, post_failed().alias("failed")
    )
    holdout_start = date_sub(to_date(F.max("sent_at")), holdout_days - 1)
    cutoff = lit(receipts.select(holdout_start).first()[0]).cast("timestamp_ntz")

    path = f"{resolve_output_dir(spark, out_dir)}/failure_model/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    train_failure_model(posts.filter(col("sent_at") < cutoff)).save(path)
    scored = score_failure_risk(
        posts.filter(col("sent_at") >= cutoff), PipelineModel.load(path)
    )
    return scored.select("receipt_id", "failed", "failure_probability")


def _categorical_features() -> dict[str, Column]:
    is_malformed = isnull(case_digits("case_number"))
    number_status = case_when(
        [(~is_non_empty("case_number"), "missing"), (is_malformed, "malformed")], "fine"
    )
    features = {
        "account": col("account_id"),
        "hour": hour("sent_at"),
        "weekday": weekday(to_date("sent_at")),
        "size": floor(log2(greatest("request_bytes", lit(1)))),
        "number": concat_ws(" ", "feed", number_status),
    }
    return {f"{name}_trait": value.cast("string") for name, value in features.items()}
