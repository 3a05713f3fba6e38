import numpy as np
import pyarrow.parquet as pq
import pytest

from docketflow.llm import permutation_index
from docketflow.llm.permutation_index import (
    InvertedFile,
    PermutationIndex,
    rows_per_partition,
)
from docketflow.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(ids, vectors, query_ids, k=5):
    unit_vectors = dict(
        zip(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    return {
        (query_id, rank, vec_id): -distance
        for query_id in query_ids
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (-unit_vectors[query_id] @ unit_vectors[vec_id], vec_id)
                for vec_id in ids
                if vec_id != query_id
            )[:k],
            1,
        )
    }


def test_inverted_file_computes_footrule_distance():
    rng = np.random.default_rng(1)
    prefixes = np.array([rng.permutation(30)[:5] for _ in range(100)])
    query = rng.permutation(30)[:12]
    query_ranks = {pivot: rank for rank, pivot in enumerate(query)}
    expected = [
        sum(abs(query_ranks.get(p, 12) - i) for i, p in enumerate(prefix))
        for prefix in prefixes
    ]
    assert InvertedFile(prefixes, 30).footrule(query).tolist() == expected


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_and_exact_scores_on_sample_data(spark, samples, size):
    table = pq.read_table(samples / size / "embeddings.parquet").to_pydict()
    ids = table["vec_id"]
    vectors = np.array(table["embedding"])
    ground_truth = exact_neighbours(
        ids, vectors, [vec_id for vec_id in ids if vec_id % 50 == 0]
    )
    scores = {
        (query_id, vec_id): score
        for (query_id, _, vec_id), score in ground_truth.items()
    }
    rows = nearest_embeddings(spark, str(samples / size)).collect()
    hits = [row for row in rows if (row.query_id, row.vec_id) in scores]
    assert len(rows) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert all(
        abs(row.score - scores[row.query_id, row.vec_id]) < 1e-14 for row in hits
    )


def test_full_reranking_is_exact_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 8))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = PermutationIndex.build(df, pivots=16, prefix=2, shard_rows=70)
    actual = index.search(
        df.filter("vec_id < 40"), prefix=2, rerank_share=1, block_rows=15
    )
    expected = exact_neighbours(range(300), vectors, range(40))
    assert {row[:3]: row.score for row in actual.collect()} == pytest.approx(expected)


def test_reported_recall_matches_brute_force_reference(spark):
    vectors = np.random.default_rng(3).normal(size=(200, 8))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = PermutationIndex.build(df, pivots=16, prefix=2)
    queries = df.filter("vec_id < 20")
    low_recall_options = {"prefix": 2, "rerank_share": 0, "min_reranked": 5}
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries, **low_recall_options).collect()
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id in exact_neighbours(range(200), vectors, range(20))
    }
    assert (
        index.recall(queries, **low_recall_options)
        == len(actual & ground_truth) / len(ground_truth)
        < 1
    )


def test_float_vectors_are_scored_in_double_precision(spark):
    vectors = [
        (1, [1.0, 0.0]),
        (2, [3 * 2.0**100, 4 * 2.0**100]),
        (3, [np.inf, 1.0]),
        (4, None),
    ]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    actual = PermutationIndex.build(df).search(df).collect()
    assert sorted(actual) == [(1, 1, 2, 0.6), (2, 1, 1, 0.6)]


def test_multi_vector_query_deduplicates_results_by_id(spark):
    vectors = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 4.0]), (3, [-1.0, 0.0])]
    df = spark.createDataFrame(vectors, VECTOR_SCHEMA)
    actual = PermutationIndex.build(df).search(df.filter("vec_id = 1"), k=2).collect()
    assert sorted(actual) == [(1, 1, 2, 0.8), (1, 2, 3, 0.0)]


def test_partition_size_grows_with_table_size_up_to_a_limit():
    partition_sizes = [
        rows_per_partition(size, width=128)
        for size in (0, 10**5, 320_000, 10**8, 10**11)
    ]
    assert partition_sizes == [8192, 8192, 20_000, 65_536, 65_536]
    assert rows_per_partition(10**8, width=4096) == 2048


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [0.0, -1e-200]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    df = spark.createDataFrame(
        [*valid_rows, *valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)],
        VECTOR_SCHEMA,
    )
    df = df.selectExpr("*", "7 AS shard", "7 AS score")
    actual = (
        PermutationIndex.build(df).search(df.filter("vec_id NOT IN (2, 3)")).collect()
    )
    assert sorted(actual) == [(1, 1, 2, pytest.approx(0.6)), (1, 2, 3, 0.0)]
    assert PermutationIndex.build(df.limit(0)).search(df).collect() == []


def test_searches_each_vector_length_separately_even_without_pivots(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "_LENGTHS_WITH_PIVOTS", 2)
    rng = np.random.default_rng(4)
    rows = []
    expected = {}
    for length, count in [(2, 9), (3, 8), (4, 7), (5, 1)]:
        ids = range(10 * length, 10 * length + count)
        vectors = rng.normal(size=(count, length))
        rows += zip(ids, vectors.tolist())
        expected |= exact_neighbours(ids, vectors, ids)
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    for routed in (False, True):
        actual = PermutationIndex.build(df, routed=routed).search(df).collect()
        assert {row[:3]: row.score for row in actual} == pytest.approx(expected)


def test_routed_index_prunes_most_regions_and_shards_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(40, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.2, (2000, 16)
    )
    vectors[1::3] = vectors[1]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = PermutationIndex.build(
        df, pivots=256, prefix=8, shard_rows=100, routed=True
    )
    assert (
        index.entries.groupBy("region", "shard").count().filter("count > 150").isEmpty()
    )

    queries = df.filter("vec_id % 30 = 0")
    for row in index.entries.filter("vec_id % 30 = 0").collect():
        assert (
            len({index.regions[16, pivot] for pivot in row.nearest[:4]})
            < len(index.shards) / 3
        )
    actual = index.search(queries, prefix=8, min_reranked=30, probes=4).collect()
    ground_truth = exact_neighbours(range(2000), vectors, range(0, 2000, 30))
    hits = {(row.query_id, row.vec_id) for row in actual} & {
        (query_id, vec_id) for query_id, _, vec_id in ground_truth
    }
    assert len(hits) >= 0.95 * len(ground_truth)
