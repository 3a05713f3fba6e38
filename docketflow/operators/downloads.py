"""Process downloads once per distinct body, since most duplicate the previous download.

Hashing a body is much cheaper than parsing it, and only distinct bodies are shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, sha2, when

from docketflow.functions.columns import or_empty
from docketflow.functions.statuses import fetch_failed
from docketflow.functions.variants import is_object, parse_variant
from docketflow.operators.joins import join_lookup
from docketflow.session import checkpoint


class Downloads(NamedTuple):
    """Downloads split into metadata rows and deduplicated bodies.

    ``rows`` replaces each ``body`` with a ``digest``, which is empty if the download failed.
    ``bodies`` holds the ``digest`` and ``body`` of each distinct successful download.
    """

    rows: DataFrame
    bodies: DataFrame

    @classmethod
    def of(cls, docs: "DataFrame | Downloads") -> "Downloads":
        """Split a DataFrame of downloads, or return an existing ``Downloads`` unchanged."""
        return (
            docs
            if isinstance(docs, cls)
            else cls(with_digest(docs), get_distinct_bodies(docs))
        )

    def checkpointed(self) -> "Downloads":
        """Checkpoint both DataFrames to avoid recomputation in jobs that reuse them."""
        return Downloads(*map(checkpoint, self))


def with_digest(docs: DataFrame) -> DataFrame:
    """Replace each ``body`` with its ``digest``, which is empty if the download failed."""
    return docs.withColumn("digest", _digest(when(~fetch_failed(), col("body")))).drop(
        "body"
    )


def get_distinct_bodies(docs: DataFrame) -> DataFrame:
    """Return the ``body`` and ``digest`` of each distinct successful download."""
    successful_docs = docs.filter(~fetch_failed() & isnotnull("body"))
    return (
        successful_docs.select("body")
        .distinct()
        .withColumn("digest", _digest(col("body")))
    )


def get_distinct_objects(docs: DataFrame) -> DataFrame:
    """Return the JSON objects in :func:`get_distinct_bodies`, parsed into the variant ``root``."""
    return _parse_objects(get_distinct_bodies(docs))


def analyse_distinct_objects(
    docs: DataFrame | Downloads,
    analyse: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Apply ``analyse`` to the rows of :func:`get_distinct_objects` and join back to the downloads.

    ``analyse`` must preserve the join key ``digest``.
    """
    metadata, bodies = Downloads.of(docs)
    return join_lookup(metadata, analyse(_parse_objects(bodies)), ["digest"], how)


def _parse_objects(bodies: DataFrame) -> DataFrame:
    return bodies.withColumn("root", parse_variant("body")).filter(is_object("root"))


def _digest(body: Column) -> Column:
    # Keep this non-nullable, or the optimizer would hash each body again to filter null join keys.
    return or_empty(sha2(body, 256))
