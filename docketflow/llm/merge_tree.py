"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each piece of text has a tree with one leaf per symbol, holding the rank of the pair that starts
there, with its position as a tiebreaker. Internal nodes hold the minimum of their children, so the
root is the leftmost pair of lowest rank. A merge updates three leaves and their paths to the root,
so a piece of ``n`` symbols takes ``O(n log n)`` time. Pieces of similar length are batched into one
array for vectorized processing.
"""

from collections.abc import Sequence

import numpy as np

NO_SYMBOL = -1

# An array with one value per piece, or a scalar for a single piece.
Numbers = np.ndarray | np.int64

# Trees are processed in batches of about this many leaves to fit in the CPU cache.
_LEAVES_PER_BATCH = 1 << 17
# With at most this many unfinished pieces, a scalar loop is faster than vectorizing.
_FEW_ROWS = 3


class MergeTable:
    """A vocabulary's BPE merges, as (left, right, merged) symbol ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).min)
        self._merged = merged
        self._ranks = pairs.argsort(kind="stable")
        self._sorted_pairs = pairs[self._ranks]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within each piece until no mergeable pair remains.

        ``symbols`` holds concatenated pieces of the given ``lengths``. In the result, each merged
        symbol is at the position of its first part, with ``NO_SYMBOL`` at the remaining positions.
        """
        merged = np.empty_like(symbols)
        starts = np.cumsum(lengths) - lengths
        # Use the smallest power of two greater than the length, so every row ends in padding.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            batch_size = max(1, _LEAVES_PER_BATCH // width)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                mask = np.arange(width) < lengths[batch, None]
                positions = (starts[batch, None] + np.arange(width))[mask]
                rows = np.full(mask.shape, NO_SYMBOL, np.int64)
                rows[mask] = symbols[positions]
                self._merge_rows(rows.reshape(-1), int(width))
                merged[positions] = rows[mask]
        return merged

    def _merge_rows(self, symbols: np.ndarray, width: int) -> None:
        size = len(symbols)
        positions = np.arange(size)
        next_pos, prev_pos = (
            np.roll(positions.reshape(-1, width), n, 1).ravel() for n in (-1, 1)
        )

        def encode_leaf(position: Numbers) -> Numbers:
            return (
                self._rank(symbols[position], symbols[next_pos[position]]) * size
                + position
            )

        def merge_at(root: Numbers) -> None:
            rank, left = divmod(root, size)
            right = next_pos[left]
            successor = next_pos[right]
            symbols[left], symbols[right] = self._merged[rank], NO_SYMBOL
            next_pos[left], prev_pos[successor] = successor, left
            for position in (prev_pos[left], left, right):
                trees.update(position, encode_leaf(position))

        trees = SegmentTrees(encode_leaf(positions), width)
        unmergeable = len(self._merged) * size
        rows = np.arange(size // width)
        while len(rows := rows[trees.roots[rows] < unmergeable]) > _FEW_ROWS:
            merge_at(trees.roots[rows])
        for row in rows:
            while trees.roots[row] < unmergeable:
                merge_at(trees.roots[row])

    def _rank(self, left: Numbers, right: Numbers) -> Numbers:
        """Return the pair's merge rank, or one past the last rank if it cannot be merged."""
        pair = left << 32 | right
        index = self._sorted_pairs.searchsorted(pair, "right") - 1
        return np.where(
            self._sorted_pairs[index] == pair, self._ranks[index], len(self._merged)
        )


class SegmentTrees:
    """One min segment tree per ``width`` consecutive leaves. ``width`` must be a power of two."""

    def __init__(self, leaves: np.ndarray, width: int) -> None:
        self._levels, self.roots = [], leaves
        while len(self.roots) * width > len(leaves):
            self._levels.append(self.roots)
            self.roots = np.minimum(self.roots[::2], self.roots[1::2])

    def update(self, position: Numbers, value: Numbers) -> None:
        """Set at most one leaf per tree and recompute its ancestors."""
        min_fn = min if np.isscalar(position) else np.minimum
        for level in self._levels:
            level[position] = value
            position, value = position >> 1, min_fn(value, level[position ^ 1])
        self.roots[position] = value
