"""An exact Hamming self-join by the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into ``m`` partitions and assign them thresholds, each at least -1, that sum to
``max_distance - m + 1``. Two fingerprints within ``max_distance`` then differ by no more than the
threshold in at least one partition. Any such allocation finds every match, so each fingerprint uses
the one with the lowest estimated cost: high thresholds where its key is selective, and -1 to skip a
partition where its key is frequent. The estimates affect only performance, never the result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from docketflow.operators.joins import join_lookup

FINGERPRINT_BITS = 64

# Maximum width of a partition slice. Each slice gets an exact histogram.
_SLICE_BITS = 11
# Target number of fingerprints per index block for a single key.
_BLOCK_SIZE = 256
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 4
_PROBES_PER_BATCH = 250_000


def find_similar_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``node`` with its ``neighbours``: smaller nodes within ``max_distance`` bits.

    ``prints`` has a 64-bit ``node`` and a unique 64-bit ``fingerprint``; it is scanned several
    times. A node's neighbours may span several rows and may contain duplicates.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"expected a distance from 0 to {FINGERPRINT_BITS - 1}")
    plan = plan_search(prints, max_distance)
    probes = prints.mapInArrow(
        plan.probes, "part int, key long, node long, fingerprint long"
    )

    def is_match(other: Column) -> Column:
        distance = bit_count(other["fingerprint"].bitwiseXOR(col("fingerprint")))
        return (other["node"] < col("node")) & (distance <= max_distance)

    candidates = probes.join(_build_index(prints, plan.partitions), ["part", "key"])
    verified = candidates.select(
        "node", F.filter("block", is_match)["node"].alias("neighbours")
    )
    return verified.filter(F.size("neighbours") > 0)


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and fixed-size lookup tables for estimating candidate counts.

    ``nearby[p][s][v, d]`` is the fraction of all ``size`` fingerprints that differ from the value
    ``v`` by exactly ``d`` bits within slice ``s`` of partition ``p``.
    """

    max_distance: int
    size: int
    partitions: Sequence[Sequence[int]]
    nearby: Sequence[Sequence[np.ndarray]]

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by partition and fingerprint."""
        return allocate_thresholds(
            [self._costs(prints, part) for part in range(len(self.partitions))]
        )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every probe key within the threshold for each fingerprint and partition."""
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            for part, thresholds in enumerate(self.thresholds(prints)):
                for rows, keys in _iter_probe_keys(
                    prints, self.partitions[part], thresholds
                ):
                    key_columns = {
                        "part": np.full(len(keys), part, np.int32),
                        "key": keys,
                    }
                    query_columns = {
                        name: batch[name].take(rows) for name in ("node", "fingerprint")
                    }
                    yield pa.record_batch(key_columns | query_columns)

    def _costs(self, prints: np.ndarray, part: int) -> np.ndarray:
        """Estimate the cost of each threshold from -1 up, assuming independent slices."""
        bits = self.partitions[part]
        distances = range(self.max_distance + 1)
        counts = np.zeros((len(prints), len(distances)))
        counts[:, 0] = self.size
        for bit_slice, table in zip(_split_bit_blocks(bits), self.nearby[part]):
            fractions = table[_extract_bits(prints, bit_slice)]
            convolved = [
                (counts[:, : d + 1] * fractions[:, d::-1]).sum(axis=1)
                for d in distances
            ]
            counts = np.stack(convolved, axis=1)
        probe_counts = np.array([comb(len(bits), d) for d in distances], float)
        return np.pad(
            (counts + _PROBE_COST * probe_counts).cumsum(axis=1), ((0, 0), (1, 0))
        )


def plan_search(prints: DataFrame, max_distance: int) -> SearchPlan:
    """Partition the bits and build their histograms in two passes over all fingerprints."""
    cooccurrence = _sum_counts(
        prints, _bit_cooccurrence_counts, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    )
    size = int(cooccurrence[FINGERPRINT_BITS, FINGERPRINT_BITS])
    joint_probs = cooccurrence[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(size, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    correlation = covariance / np.outer(stddev, stddev)
    partitions = group_correlated_bits(correlation, partition_count(size, max_distance))

    bit_slices = [
        bit_slice for bits in partitions for bit_slice in _split_bit_blocks(bits)
    ]
    num_bins = 1 << _SLICE_BITS

    def count_values(batch: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(_extract_bits(batch, bit_slice), minlength=num_bins)
                for bit_slice in bit_slices
            ]
        )

    histograms = iter(
        _sum_counts(prints, count_values, (len(bit_slices), num_bins)) / max(size, 1)
    )
    distance_tables = [
        [
            _count_neighbors_by_distance(next(histograms), len(bit_slice), max_distance)
            for bit_slice in _split_bit_blocks(bits)
        ]
        for bits in partitions
    ]
    return SearchPlan(max_distance, size, partitions, distance_tables)


def partition_count(size: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated search cost.

    Fewer, wider partitions need more probes but keep keys selective in a large corpus. The count
    is capped at ``max_distance``, which leaves some slack for threshold allocation.
    """

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        num_probes = sum(comb(width, step // count) for step in range(max_distance + 1))
        return num_probes * (_PROBE_COST + size / 2**width)

    return min(range(1, max(max_distance, 1) + 1), key=estimate_cost)


def group_correlated_bits(correlation: np.ndarray, count: int) -> list[list[int]]:
    """Greedily group correlated bits into ``count`` evenly sized partitions.

    Each starts from the most correlated unassigned bit and adds the bits most correlated with its
    members. This confines data skew to a few partitions, which the thresholds can then skip.
    """
    abs_correlation = np.abs(correlation)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for part in range(count):
        bits = []
        for _ in range(len(unassigned) // (count - part)):
            scores = abs_correlation[np.ix_(unassigned, bits or unassigned)].sum(axis=1)
            bits.append(unassigned.pop(scores.argmax()))
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Choose thresholds that minimise total cost by dynamic programming, vectorized over rows.

    ``costs[p][row, t + 1]`` is the cost of threshold ``t`` in partition ``p``, up to the maximum
    distance. Thresholds start at -1 and share a budget of ``max_distance + 1`` increments.
    """
    num_rows, num_thresholds = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        candidates = [
            cost[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(num_thresholds)
        ]
        backpointers.append(
            np.stack([totals.argmin(axis=1) for totals in candidates], axis=1)
        )
        min_costs = np.stack([totals.min(axis=1) for totals in candidates], axis=1)

    remaining = np.full(num_rows, num_thresholds - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _build_index(prints: DataFrame, partitions: Sequence[Sequence[int]]) -> DataFrame:
    """Index fingerprints by their key in each partition, salting hot keys into multiple blocks."""
    keys = array(
        *(col("fingerprint").bitwiseAND(_bitmask(bits)) for bits in partitions)
    )
    entries = prints.select(
        "node", "fingerprint", posexplode(keys).alias("part", "key")
    )
    hot_keys = entries.groupBy("part", "key").count().filter(col("count") > _BLOCK_SIZE)
    salt = pmod(xxhash64("fingerprint"), ceil(col("count") / _BLOCK_SIZE)).alias("salt")
    blocks = join_lookup(entries, hot_keys, ["part", "key"]).groupBy(
        "part", "key", salt
    )
    return blocks.agg(collect_list(struct("node", "fingerprint")).alias("block")).drop(
        "salt"
    )


def _iter_probe_keys(
    prints: np.ndarray, bits: Sequence[int], thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of row indices and probe keys within each row's threshold."""
    keys = prints & _bitmask(bits)
    for distance in range(min(thresholds.max(initial=-1), len(bits)) + 1):
        masks = _bit_flip_masks(bits, distance)
        rows = np.flatnonzero(thresholds >= distance)
        for batch_rows in np.array_split(
            rows, 1 + len(rows) * len(masks) // _PROBES_PER_BATCH
        ):
            yield batch_rows.repeat(len(masks)), (
                keys[batch_rows, None] ^ masks
            ).ravel()


def _sum_counts(
    prints: DataFrame, count: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``count`` to each batch of fingerprints and sum the resulting fixed-shape arrays."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count(b["fingerprint"].to_numpy()) for b in batches), np.zeros(shape, int)
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    subtotals = prints.select("fingerprint").mapInArrow(
        aggregate_partition, "cell long, count long"
    )
    total = np.zeros(shape, int)
    for cell, value in subtotals.groupBy("cell").sum("count").collect():
        total.flat[cell] = value
    return total


def _bit_cooccurrence_counts(prints: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set. An extra, always-set bit gives the row count."""
    bits = np.pad(
        prints[:, None] >> np.arange(FINGERPRINT_BITS) & 1,
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    return (bits.T.astype(float) @ bits.astype(float)).astype(int)


def _count_neighbors_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)[:, None]
    counts_by_distance = [
        histogram[values ^ _bit_flip_masks(range(width), d)]
        for d in range(max_distance + 1)
    ]
    return np.stack([counts.sum(axis=1) for counts in counts_by_distance], axis=1)


def _split_bit_blocks(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(np.array(bits), -(-len(bits) // _SLICE_BITS))


def _extract_bits(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into the low bits of an integer."""
    return (prints[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


def _bit_flip_masks(bits: Sequence[int], distance: int) -> np.ndarray:
    return np.array(
        [_bitmask(subset) for subset in combinations(bits, distance)], np.int64
    )


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
