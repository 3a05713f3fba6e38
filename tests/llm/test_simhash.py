import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from docketflow.llm import pigeonhole
from docketflow.llm.components import connected_components
from docketflow.llm.queries import simhash_groups
from docketflow.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    random_words,
    read_sample_texts,
    words,
)


def fingerprint(text):
    tokens = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def skewed_fingerprints(spark):
    """Generate random fingerprints with a dense cluster and correlated bits 3, 30 and 63."""
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 600, np.uint64)
    correlated_mask = np.uint64(1 << 3 | 1 << 30 | 1 << 63)
    base = np.where(base & 8, base | correlated_mask, base & ~correlated_mask)
    flips = np.uint64(1) << rng.integers(0, 64, (2400, 4), np.uint64)
    flips *= rng.random(flips.shape) < 0.7
    centres = np.concatenate([base[:1].repeat(1200), base, base])
    values = np.unique([*base, *centres ^ np.bitwise_xor.reduce(flips, axis=1)])
    table = pa.table(
        {"node": np.arange(len(values)), "fingerprint": values.view(np.int64)}
    )
    return values, spark.createDataFrame(table).repartition(3)


@pytest.mark.parametrize("distance, partitions", [(0, 1), (3, 2), (3, 3), (6, 5)])
def test_finds_all_pairs_within_distance(
    spark, as_if_huge, monkeypatch, distance, partitions
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    values, fingerprints_df = skewed_fingerprints(spark)
    rows = pigeonhole.find_similar_fingerprints(fingerprints_df, distance).collect()
    is_close = np.bitwise_count(values[:, None] ^ values) <= distance
    expected = set(map(tuple, np.argwhere(np.tril(is_close, -1)).tolist()))
    assert {
        (row.node, neighbour) for row in rows for neighbour in row.neighbours
    } == expected


def test_correlated_bits_share_a_partition_and_thresholds_differ(spark):
    values, fingerprints_df = skewed_fingerprints(spark)
    plan = pigeonhole.plan_search(fingerprints_df, 3)
    assert sorted(bit for bits in plan.partitions for bit in bits) == list(range(64))
    assert any({3, 30, 63} <= set(bits) for bits in plan.partitions)
    thresholds = plan.thresholds(values.view(np.int64))
    assert set(thresholds.sum(axis=0)) == {3 - len(plan.partitions) + 1}
    assert np.unique(thresholds, axis=1).shape[1] > 1


def test_threshold_allocation_minimizes_cost():
    costs = np.pad(
        np.random.default_rng(2).random((3, 200, 4)).cumsum(2), [(0, 0), (0, 0), (1, 0)]
    )
    feasible = [steps for steps in product(range(5), repeat=3) if sum(steps) == 4]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(list(costs)).T):
        assert tuple(thresholds + 1) == min(
            feasible, key=lambda s: costs[range(3), row, s].sum()
        )


def test_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.partition_count(size, 3) for size in (0, 10**6, 10**10)] == [
        3,
        3,
        2,
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((900, n) for n in range(500, 700)), (1000, 1000)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    df = spark.createDataFrame(
        [(a, [b]) for a, b in edges], "node long, neighbours array<long>"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(df.repartition(7)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_simhash_groups_match_brute_force_on_sample_documents(spark, samples):
    hashes = {
        doc_id: fingerprint(text)
        for doc_id, text in read_sample_texts(samples / "sf0.001")
    }
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    expected = [
        (n, f"{hashes[n]:016x}", root)
        for n, root in reference_connected_components(hashes, edges).items()
    ]
    assert sorted(simhash_groups(spark, str(samples / "sf0.001")).collect()) == sorted(
        expected
    )


def test_groups_edge_case_and_very_long_texts(spark):
    long_text = " ".join(random_words(random.Random(4), 30_000))
    texts = [*EDGE_CASE_TEXTS, "two  words", long_text, f"{long_text.upper()} more"]
    rows = sorted(group_near_duplicates(frame(spark, enumerate(texts))).collect())
    assert [row.fingerprint % 2**64 for row in rows] == list(map(fingerprint, texts))
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 4, 10, 10]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (3, "c"),
        (3, "b"),
        (4, "c"),
    ]
    docs_df = frame(spark, rows).selectExpr("*", "7 AS row", "map(1, 2) AS fingerprint")
    actual = drop_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert actual == [
        (*row, 7, {1: 2}) for row in [(None, "a"), (None, "a"), (1, "a"), (3, "b")]
    ]
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
