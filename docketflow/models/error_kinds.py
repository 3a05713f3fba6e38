"""Clustering of error bodies into a few failure kinds, despite varying ids and stack traces.

Each body is normalised to its set of words (its ``wording``). A few wordings are chosen as
exemplars, and each body is assigned to the exemplar with the highest Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_union,
    col,
    count,
    desc,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    xxhash64,
)

from docketflow.functions.columns import is_non_empty
from docketflow.functions.statuses import is_rejected
from docketflow.operators.joins import join_lookup
from docketflow.operators.receipts import deduplicate_receipts
from docketflow.session import checkpoint, resolve_output_dir
from docketflow.sources.outputs import publish_snapshot
from docketflow.sources.tables import read_table, table_path


def wording(body: str = "body") -> Column:
    """Normalise text to its sorted, distinct, case-folded words, dropping any with a digit.

    This removes ids, line numbers and timestamps, so most bodies of one failure share a wording.
    """
    words = regexp_extract_all(
        lower(upper(body)), lit(r"(?<![\pL0-9])\pL++(?![0-9])"), 0
    )
    return array_join(sort_array(array_distinct(words)), " ")


def choose_exemplars(
    wordings: DataFrame, kinds: int, shortlist: int = 500
) -> list[str]:
    """Select up to ``kinds`` exemplars from distinct ``wording`` rows using k-means++ seeding.

    Each wording is weighted by its ``receipts`` and its squared distance to the nearest exemplar,
    so a failure with slightly varying bodies is as likely to be found as one with identical bodies.
    Sampling is hash-based and deterministic across runs.

    Priorities (``claim``) never increase, so one table scan can yield several exemplars from the
    top ``shortlist`` candidates, as long as they still outrank the rows that were not collected.
    ``shortlist`` does not affect the result.
    """
    uniform = (shiftrightunsigned(xxhash64("wording"), 12) + 0.5) / 2.0**52
    weighted = wordings.select(
        "wording", (col("receipts") / -log(uniform)).alias("pull")
    )
    exemplars: list[str] = []

    def get_priority(row: Row) -> float:
        distance = min(
            (_jaccard_distance(row.wording, exemplar) for exemplar in exemplars),
            default=1.0,
        )
        return row.pull * distance * distance

    while len(exemplars) < kinds:
        min_distance = (
            array_min(_exemplar_distances(exemplars)) if exemplars else lit(1.0)
        )
        priorities = weighted.withColumn(
            "claim", col("pull") * min_distance * min_distance
        )
        candidates = priorities.orderBy(desc("claim")).take(shortlist)
        if not candidates or candidates[0].claim == 0:
            break
        cutoff = candidates[-1].claim if len(candidates) == shortlist else 0
        exemplars.append(candidates[0].wording)
        while (
            len(exemplars) < kinds
            and get_priority(best := max(candidates, key=get_priority)) > cutoff
        ):
            exemplars.append(best.wording)
    return exemplars


def nearest_exemplar(exemplars: Sequence[str]) -> Column:
    """Return the index of the exemplar closest to the row's ``wording``."""
    distances = _exemplar_distances(exemplars)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def cluster_error_bodies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, kinds: int = 20
) -> DataFrame:
    """Cluster rejections by body text and write cluster sizes and examples to ``error_kinds``."""
    rejected = read_table(spark, data_dir, "receipts").filter(
        is_rejected() & is_non_empty("body")
    )
    errors = deduplicate_receipts(rejected, "status", "body").withColumn(
        "wording", wording()
    )
    aggregations = [count("*").alias("receipts"), F.min("body").alias("example")]
    wordings = checkpoint(errors.groupBy("wording").agg(*aggregations))
    exemplars = choose_exemplars(wordings, kinds)
    clustered = wordings.withColumn("cluster_id", nearest_exemplar(exemplars))
    summary = clustered.groupBy("cluster_id").agg(
        F.sum("receipts").alias("receipts"),
        max_by("example", struct("receipts", "wording")).alias("example"),
    )
    publish_snapshot(
        summary, table_path(resolve_output_dir(spark, out_dir), "error_kinds")
    )
    labels = clustered.select("wording", "cluster_id")
    return join_lookup(errors, labels, ["wording"]).select(
        "receipt_id", "status", "cluster_id"
    )


def _exemplar_distances(exemplars: Sequence[str]) -> Column:
    """Return the Jaccard distance from the row's ``wording`` to each exemplar."""
    words = split("wording", " ")

    def distance_to(exemplar: Column) -> Column:
        exemplar_words = split(exemplar, " ")
        return 1 - size(array_intersect(words, exemplar_words)) / size(
            array_union(words, exemplar_words)
        )

    return transform(lit(list(exemplars)).cast("array<string>"), distance_to)


def _jaccard_distance(left: str, right: str) -> float:
    left_words = set(left.split(" "))
    right_words = set(right.split(" "))
    return 1 - len(left_words & right_words) / len(left_words | right_words)
