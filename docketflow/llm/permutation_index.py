"""Approximate cosine neighbours from a permutation index (Amato and Savino's metric inverted file).

Each vector is represented by a ranked list of its nearest pivots. Similar vectors have similar
pivot rankings, so the Spearman footrule between two rankings is a proxy for their distance. Each
shard of the index keeps one posting list per pivot. A query reads only the posting lists of its
nearest pivots, ranks those candidates by footrule and reranks the best by exact cosine similarity.

Shards are grouped into *regions*, and a query scans only the regions it is routed to. By default
there is one region per vector dimension. A *routed* index partitions these further by nearest
pivot. This prunes most of the index for clustered vectors, whereas uniformly distributed vectors
have neighbours in every region.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketflow.session import checkpoint

# Batch size for comparing vectors against all pivots or a whole shard.
_ROWS_PER_BATCH = 256
# Approximate cap on the vector components and pivot ids in one shard or query block.
_VALUES_PER_PARTITION = 1 << 23
# Target partition count and minimum rows per partition, both subject to the cap above.
_WANTED_PARTS, _MIN_PART_ROWS = 16, 8192
# Only the most common vector dimensions get pivots. The rest fall back to exact search.
_LENGTHS_WITH_PIVOTS = 8
_ANY_PIVOT = -1
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# (vector dimension, nearest pivot id or `_ANY_PIVOT`)
Cell = tuple[int, int]


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded permutation index for approximate nearest neighbour search.

    ``pivots`` maps each dimension to its L2-normalized pivots, ``regions`` maps each cell to its
    region, and ``shards`` maps each region to its shard count. ``entries`` has the columns
    ``vec_id``, ``embedding``, ``nearest``, ``region`` and ``shard``.
    """

    pivots: Mapping[int, np.ndarray]
    regions: Mapping[Cell, int]
    shards: Mapping[int, int]
    entries: DataFrame
    routed: bool

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 4096,
        prefix: int = 32,
        shard_rows: int | None = None,
        routed: bool = False,
    ) -> "PermutationIndex":
        """Index each (``vec_id``, ``embedding``) row by its ``prefix`` nearest pivots.

        Cosine similarity is undefined across dimensions, so each dimension is indexed and searched
        separately. Its pivots are a hash-based sample of at most ``pivots`` distinct vectors. Only
        the pivots and per-cell counts are collected to the driver. Each region is hash-partitioned
        by id into shards of about ``shard_rows`` rows (default: :func:`rows_per_partition`), so
        frequent vectors do not cause skew.

        Rows are dropped if the id is null, or if the vector is null, all zeros or contains a null
        or non-finite component. Rows are deduplicated, and other columns are ignored.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_col = F.size("embedding").alias("length")
        dim_counts = Counter(dict(sorted(valid_df.groupBy(dim_col).count().collect())))
        top_dims = (dim for dim, _ in dim_counts.most_common(_LENGTHS_WITH_PIVOTS))
        pivots_by_dim = {
            dim: _sample_vectors(valid_df, dim, pivots) for dim in top_dims
        }

        routing_pivot = (
            coalesce(get("nearest", 0), lit(_ANY_PIVOT)) if routed else lit(_ANY_PIVOT)
        )
        assigned_df = checkpoint(_with_nearest_pivots(valid_df, pivots_by_dim, prefix))
        assigned_df = assigned_df.select("*", dim_col, routing_pivot.alias("pivot"))
        cell_counts = {(dim, _ANY_PIVOT): size for dim, size in dim_counts.items()}
        if routed:
            counts_df = assigned_df.groupBy("length", "pivot").count()
            cell_counts = {
                (dim, pivot): size for dim, pivot, size in counts_df.collect()
            }

        regions, shards = {}, {}
        for dim, size in dim_counts.items():
            capacity = shard_rows or rows_per_partition(size, dim + prefix)
            order = (
                _order_pivots_by_proximity(pivots_by_dim[dim])
                if routed and dim in pivots_by_dim
                else [_ANY_PIVOT]
            )
            for cells in _pack_cells(
                [(dim, pivot) for pivot in order], cell_counts, capacity
            ):
                regions |= dict.fromkeys(cells, len(shards))
                shards[len(shards)] = ceil(
                    sum(cell_counts[cell] for cell in cells) / capacity
                )
        lookup_rows = [
            (*cell, region, shards[region]) for cell, region in regions.items()
        ]
        entries = _join_lookup_table(
            assigned_df, lookup_rows, "length int, pivot int, region int, shards long"
        )
        entries = entries.select(
            "vec_id", "embedding", "nearest", "region", _hash_partition_id("shard")
        )
        return cls(pivots_by_dim, regions, shards, entries, routed)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        prefix: int = 128,
        rerank_share: float = 0.1,
        min_reranked: int = 128,
        block_rows: int | None = None,
        probes: int | None = 8,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        ``queries`` has ``vec_id`` and ``embedding``, filtered as in :meth:`build`. The result has
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. A query never matches its own
        id. ``score`` is the exact cosine similarity in double precision, with ties broken by the
        smaller id. If a query or indexed id has several vectors, only its best score is kept.

        In a routed index, a query probes the regions of its ``probes`` nearest pivots, or all
        regions of its dimension if ``probes`` is None. Within a shard, it reads the posting lists
        of its ``prefix`` nearest pivots and reranks the top ``rerank_share`` of rows by footrule
        (at least ``min_reranked``, including ties). ``probes=None`` with ``rerank_share=1`` gives
        an exact search. Each task processes one shard and one block of about ``block_rows``
        queries, and returns at most ``k`` rows per query.
        """
        assigned_df = _with_nearest_pivots(
            _filter_valid_vectors(queries), self.pivots, prefix
        )
        routed_queries = checkpoint(self._with_regions(assigned_df, probes))
        query_counts = (
            routed_queries.groupBy("region", F.size("embedding")).count().collect()
        )
        lookup_rows = [
            (
                region,
                self.shards[region],
                ceil(n / (block_rows or rows_per_partition(n, dim + prefix))),
            )
            for region, dim, n in query_counts
        ]

        def group_by_tile(
            rows: DataFrame, partition_id: Column, replicate_by: str
        ) -> GroupedData:
            joined_df = _join_lookup_table(
                rows, lookup_rows, "region int, shards long, blocks long"
            )
            replica_id = explode(sequence(lit(0), col(f"{replicate_by}s") - 1)).alias(
                replicate_by
            )
            replicated_df = joined_df.select(
                "vec_id", "embedding", "nearest", "region", partition_id, replica_id
            )
            return replicated_df.groupBy("region", "shard", "block")

        def search_shard(entries: pa.Table, block: pa.Table) -> pa.Table:
            if not entries.num_rows or not block.num_rows:
                return _MATCH_SCHEMA.empty_table()
            min_candidates = max(k, min_reranked)
            max_candidates = max(min_candidates, ceil(rerank_share * entries.num_rows))
            return _Shard(entries).search(block, k, min_candidates, max_candidates)

        shards = group_by_tile(self.entries, col("shard"), "block")
        tiles = shards.cogroup(
            group_by_tile(routed_queries, _hash_partition_id("block"), "shard")
        )
        matches = tiles.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        if len(self.shards) > 1:
            # Deduplicate across regions: vectors sharing an id are only co-located within a region.
            matches = matches.groupBy("query_id", "vec_id").agg(
                F.max("score").alias("score")
            )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked_df = matches.withColumn("rank", row_number().over(rank_window))
        return ranked_df.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(self, queries: DataFrame, k: int = 5, **options: float) -> float:
        """Return the recall@k of :meth:`search` with the given ``options``.

        Ground truth comes from an exact search over all rows. Recall is 1 if that is empty.
        """
        matches = self.search(queries, k, **options).select(
            "query_id", "vec_id", "rank"
        )
        ground_truth = self.search(queries, k, rerank_share=1, probes=None).select(
            "query_id", "vec_id"
        )
        joined_df = ground_truth.join(matches, ["query_id", "vec_id"], "left")
        hits, total = joined_df.agg(F.count("rank"), F.count("*")).first()
        return hits / total if total else 1.0

    def _with_regions(self, queries: DataFrame, probes: int | None) -> DataFrame:
        """Return one row per query and probed ``region``."""
        with_length_df = queries.withColumn("length", F.size("embedding"))
        if not self.routed or probes is None:
            lookup_rows = {(dim, region) for (dim, _), region in self.regions.items()}
            return _join_lookup_table(
                with_length_df, sorted(lookup_rows), "length int, region int"
            ).drop("length")
        probe_pivots = array_append(F.slice("nearest", 1, probes), _ANY_PIVOT)
        lookup_rows = [(*cell, region) for cell, region in self.regions.items()]
        probes_df = with_length_df.withColumn("pivot", explode(probe_pivots))
        routed_queries = _join_lookup_table(
            probes_df, lookup_rows, "length int, pivot int, region int"
        )
        return routed_queries.drop("length", "pivot").distinct()


def rows_per_partition(size: int, width: int) -> int:
    """Return the target rows per shard or query block for ``size`` rows of ``width`` values each.

    Each shard is replicated once per block, and vice versa. To limit replication, partition size
    grows with the table until it reaches the per-task cap.
    """
    return max(
        1,
        min(max(_MIN_PART_ROWS, size // _WANTED_PARTS), _VALUES_PER_PARTITION // width),
    )


class InvertedFile:
    """Posting lists mapping each pivot to the rows and positions where it occurs in ``nearest``."""

    def __init__(self, nearest: np.ndarray, pivot_count: int) -> None:
        self._size, self._prefix = nearest.shape
        rows, positions = np.divmod(nearest.argsort(axis=None), self._prefix)
        self._lengths = np.bincount(nearest.ravel(), minlength=pivot_count)
        offsets = self._lengths.cumsum()
        self._rows = np.split(rows, offsets)
        self._positions = np.split(positions.astype("i4"), offsets)

    def footrule(self, query: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance from each row's pivot ranking to ``query``.

        A pivot missing from the query is ranked just past the longer of the two prefixes.
        """
        return (
            max(len(query), self._prefix) - np.arange(self._prefix)
        ).sum() - self._saved(query)

    def nearest_rows(self, query: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` lowest-footrule rows in the query's posting lists, plus ties."""
        reductions = self._saved(query)
        rows = np.flatnonzero(reductions > 0)
        if len(rows) <= count:
            return rows
        reductions = reductions[rows].astype("i4")
        return rows[reductions >= np.partition(reductions, -count)[-count]]

    def _saved(self, query: np.ndarray) -> np.ndarray:
        """Return each row's footrule reduction relative to a row sharing no query pivots."""
        pivots = query.tolist()
        rows = np.concatenate([self._rows[pivot] for pivot in pivots])
        row_ranks = np.concatenate([self._positions[pivot] for pivot in pivots])
        query_ranks = np.arange(len(query), dtype="i4").repeat(self._lengths[query])
        return np.bincount(
            rows,
            max(len(query), self._prefix) - row_ranks - abs(query_ranks - row_ranks),
            self._size,
        )


class _Shard:
    """An in-memory index shard whose vectors all have the same dimension."""

    def __init__(self, entries: pa.Table) -> None:
        self._ids, self._vectors, self._nearest = _to_numpy_arrays(entries)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._rough = _l2_normalize(self._vectors).astype(np.float32)
        # Over-fetch, since the top rows may include self-matches or duplicate ids.
        self._spare = len(self._ids) - len(np.unique(self._ids)) + 1

    def search(
        self, queries: pa.Table, k: int, min_candidates: int, max_candidates: int
    ) -> pa.Table:
        """Return the top ``k`` ids per query by reranking its candidate rows."""
        query_ids, vectors, nearest = _to_numpy_arrays(queries)
        candidates = self._shortlists(
            _l2_normalize(vectors).astype(np.float32),
            nearest,
            min_candidates,
            max_candidates,
        )
        matches = []
        for query_id, vector, (rows, approx_scores) in zip(
            query_ids, vectors, candidates
        ):
            rows = self._contenders(rows, approx_scores, k)
            ids, scores = self._rerank(rows[self._ids[rows] != query_id], vector, k)
            matches.append((np.full(len(ids), query_id), ids, scores))
        match_table = pa.table(
            [np.concatenate(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
        )
        pairs = match_table.group_by(["query_id", "vec_id"], use_threads=False)
        return pairs.aggregate([("score", "max")]).rename_columns(
            {"score_max": "score"}
        )

    def _shortlists(
        self,
        queries: np.ndarray,
        nearest: np.ndarray,
        min_candidates: int,
        max_candidates: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's candidate rows and their single-precision cosine similarities."""
        all_rows = np.arange(len(self._ids))
        if max_candidates + self._spare >= len(all_rows) or not nearest.size:
            for start in range(0, len(queries), _ROWS_PER_BATCH):
                similarities = queries[start : start + _ROWS_PER_BATCH] @ self._rough.T
                yield from ((all_rows, scores) for scores in similarities)
            return
        postings = InvertedFile(self._nearest, nearest.max() + 1)
        for query, pivots in zip(queries, nearest):
            rows = postings.nearest_rows(pivots, max_candidates + self._spare)
            if len(rows) < min_candidates + self._spare:
                yield all_rows, self._rough @ query
            else:
                yield rows, self._rough.take(rows, axis=0) @ query

    def _contenders(
        self, rows: np.ndarray, approx_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Keep the rows that could rank in the top ``k``, allowing for float32 rounding error."""
        count = k + self._spare
        if len(rows) <= count:
            return rows
        tolerance = (self._rough.shape[1] + 4) * np.finfo(np.float32).eps
        return rows[
            approx_scores >= np.partition(approx_scores, -count)[-count] - tolerance
        ]

    def _rerank(
        self, rows: np.ndarray, vector: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        # Unlike a matrix product, this sums every row in the same order: equal vectors tie exactly.
        dot_products = (self._vectors[rows] * vector).sum(axis=1)
        ids = self._ids[rows]
        scores = dot_products / (self._norms[rows] * np.linalg.norm(vector))
        order = np.lexsort((ids, -scores))
        _, first_indices = np.unique(ids[order], return_index=True)
        top_k = order[np.sort(first_indices)[:k]]
        return ids[top_k], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Upcast float32 only inside the tasks, which halves storage and shuffle size.
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = vectors.select(col("vec_id").cast("long"), embedding)
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return rows.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )


def _sample_vectors(vectors: DataFrame, length: int, size: int) -> np.ndarray:
    """Sample the ``size`` lowest-hash distinct vectors, shuffling only the hashes of the rest."""
    same_dim_df = vectors.where(F.size("embedding") == length)
    hashed_df = same_dim_df.select(xxhash64("embedding").alias("hash"), "embedding")
    lowest_hashes = hashed_df.select("hash").distinct().orderBy("hash").limit(size)
    sample_df = hashed_df.join(broadcast(lowest_hashes), "hash", "left_semi").distinct()
    table = sample_df.orderBy("hash", "embedding").limit(size).toArrow()
    return _l2_normalize(_to_scaled_matrix(table["embedding"].combine_chunks(), length))


def _order_pivots_by_proximity(pivots: np.ndarray) -> Iterator[int]:
    """Yield pivot ids in greedy nearest-neighbour order, which keeps clusters contiguous."""
    unvisited, current = np.ones(len(pivots), bool), 0
    for _ in pivots:
        yield current
        unvisited[current] = False
        current = int(np.where(unvisited, pivots @ pivots[current], -np.inf).argmax())


def _pack_cells(
    cells: list[Cell], counts: Mapping[Cell, int], capacity: int
) -> Iterator[list[Cell]]:
    """Pack consecutive non-empty cells into groups of at most ``capacity`` rows.

    A cell that exceeds the capacity forms its own group.
    """
    group, row_count = [], 0
    for cell in filter(counts.__contains__, cells):
        if group and row_count + counts[cell] > capacity:
            yield group
            group, row_count = [], 0
        group.append(cell)
        row_count += counts[cell]
    yield group


def _join_lookup_table(
    rows: DataFrame, lookup_rows: list[tuple], schema: str
) -> DataFrame:
    """Broadcast-join a lookup table (at most one row per pivot or dimension) on shared columns."""
    fields = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    lookup_df = rows.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(lookup_rows, fields))
    )
    return rows.join(
        broadcast(lookup_df),
        [name for name in lookup_df.columns if name in rows.columns],
    )


def _hash_partition_id(part: str) -> Column:
    return pmod(xxhash64("vec_id"), col(f"{part}s")).alias(part)


def _with_nearest_pivots(
    vectors: DataFrame, pivots: Mapping[int, np.ndarray], prefix: int
) -> DataFrame:
    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                dim_batch = batch.filter(dims == dim)
                dim_pivots = pivots.get(dim, np.zeros((0, dim)))
                for start in range(0, dim_batch.num_rows, _ROWS_PER_BATCH):
                    rows = dim_batch.slice(start, _ROWS_PER_BATCH)
                    nearest = _nearest_pivots(
                        _to_scaled_matrix(rows["embedding"], dim), dim_pivots, prefix
                    )
                    yield rows.append_column("nearest", pa.array(list(nearest)))

    schema = f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, nearest array<int>"
    return vectors.distinct().mapInArrow(assign_pivots, schema)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    if not len(pivots):
        return np.zeros((len(vectors), 0), np.int32)
    distances = -vectors @ pivots.T
    prefix = min(prefix, len(pivots))
    nearest = distances.argpartition(prefix - 1, axis=1)[:, :prefix]
    order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, vectors, nearest = (
        rows[c].combine_chunks() for c in ("vec_id", "embedding", "nearest")
    )
    pivot_rankings = nearest.flatten().to_numpy().reshape(len(ids), len(nearest[0]))
    return ids.to_numpy(), _to_scaled_matrix(vectors, len(vectors[0])), pivot_rankings


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    """Stack vectors as rows, scaled losslessly by powers of two so squaring cannot overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, length)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
