"""An append-only Merkle tree that incrementally updates each node's witness (inclusion proof).

The tree keeps only a stack of *open* subtrees: complete subtrees of decreasing height that have no
right sibling yet, like the set bits of a binary counter. Each node in an open subtree has a partial
witness up to that subtree's root. When the sibling is complete, each side's root is appended to the
other side's witnesses, and the two are merged into one open subtree.
"""

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# One level of a witness: the parent digest is the hash of `left` + current digest + `right`.
PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})
_NO_SIBLING = 0


class _Subtree(NamedTuple):
    digest: str
    height: int
    nodes: slice


class MerkleTree:
    """A Merkle tree over up to ``2 ** height`` hex digests."""

    def __init__(self, height: int) -> None:
        self._height, self._size = height, 0
        self._open: list[_Subtree] = []
        # Each proof step is stored once; a witness is a row of step indices.
        self._steps = [("", "")]
        self._witnesses = np.full((1 << height, height), _NO_SIBLING, np.int32)

    def append(self, digest: str) -> None:
        """Append a leaf and merge every pair of sibling subtrees that it completes."""
        subtree = _Subtree(digest, 0, slice(self._size, self._size + 1))
        self._size += 1
        while self._has_sibling(subtree):
            subtree = self._joined(self._open.pop(), subtree)
        self._open.append(subtree)

    def close(self) -> str:
        """Return the root digest once all leaves are appended. An unpaired node is hashed alone."""
        subtree = self._open.pop()
        while subtree.height < self._height:
            if self._has_sibling(subtree):
                subtree = self._joined(self._open.pop(), subtree)
            else:
                subtree = _Subtree(
                    _hash(subtree.digest), subtree.height + 1, subtree.nodes
                )
        return subtree.digest

    def witnesses(self, upper_steps: pa.StructArray) -> pa.ListArray:
        """Return each leaf's proof steps to the root, followed by the ``upper_steps`` above it.

        Must be called after :meth:`close`.
        """
        steps = pa.concat_arrays(
            [pa.array(self._steps, PROOF_STEP_TYPE), upper_steps.cast(PROOF_STEP_TYPE)]
        )
        upper_indices = np.tile(
            np.arange(len(self._steps), len(steps)), (self._size, 1)
        )
        step_indices = np.hstack([self._witnesses[: self._size], upper_indices])
        offsets = np.arange(self._size + 1) * step_indices.shape[1]
        return pa.ListArray.from_arrays(offsets, steps.take(step_indices.ravel()))

    def _has_sibling(self, subtree: _Subtree) -> bool:
        return bool(self._open) and self._open[-1].height == subtree.height

    def _joined(self, left: _Subtree, right: _Subtree) -> _Subtree:
        for child, step in ((left, ("", right.digest)), (right, (left.digest, ""))):
            self._witnesses[child.nodes, child.height] = len(self._steps)
            self._steps.append(step)
        nodes = slice(left.nodes.start, right.nodes.stop)
        return _Subtree(_hash(left.digest + right.digest), left.height + 1, nodes)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()
