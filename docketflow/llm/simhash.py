"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    min_by,
    struct,
)

from docketflow.llm.components import connected_components
from docketflow.llm.pigeonhole import FINGERPRINT_BITS, find_similar_fingerprints
from docketflow.llm.texts import apply_text_udf
from docketflow.operators.joins import join_lookup
from docketflow.session import checkpoint

_SEED = 42


def simhash(shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; a
    shorter text is one shingle. A bit is set if it is set in the XXH64 hashes of over half of the
    shingles, including duplicates. A text with no words has a fingerprint of zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "long"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, :func:`simhash` ``fingerprint`` and ``component_id`` for each input row.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. The search is exact. Fingerprints
    are deduplicated first, so exact duplicates generate no candidate pairs, however many there are.

    Null and empty texts are matched like any other, and long texts are not truncated. Rows with
    the same id belong to the same component. A row with a null id has no edges and a null
    component. Other columns are ignored.
    """
    fingerprint = simhash(shingle_words).alias("fingerprint")
    fingerprints = checkpoint(docs.select(col("doc_id").cast("long"), fingerprint))
    rows_with_id = fingerprints.filter(isnotnull("doc_id"))
    representatives = checkpoint(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    duplicates = join_lookup(
        rows_with_id, representatives, ["fingerprint"], "inner"
    ).filter("doc_id != node")
    edges = find_similar_fingerprints(representatives, max_distance).unionByName(
        duplicates.select("node", array("doc_id").alias("neighbours"))
    )
    grouped = fingerprints.join(
        connected_components(edges).toDF("doc_id", "root"), "doc_id", "left"
    )
    component_id = coalesce("root", "doc_id").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`group_near_duplicates`.

    Rows with the same id are deduplicated by keeping the one whose text sorts first. All rows with
    a null id are kept. The input columns are preserved, regardless of their names.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id").distinct()
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_by_id = (
        rows.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(min_by("row", struct("row.text")).alias("row"))
    )
    deduplicated = unique_by_id.join(duplicate_ids, "doc_id", "left_anti")
    return deduplicated.unionByName(rows.filter(isnull("doc_id"))).select("row.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(
        [xxhash.xxh64_digest(b" ".join(shingle), _SEED) for shingle in shingles]
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, FINGERPRINT_BITS)
    majority = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)
