"""Rolling hashes over shards of a few megabytes of documents, with a compact shuffle format.

Documents are partitioned into *shards*, and hashes into *buckets*. A hash is encoded as a ``key``
whose high 32 bits are its bucket and whose low 32 bits are its *tag*. All entries exchanged between
a shard and a bucket are packed into arrays, one row per message kind, so each hash adds four bytes
to the shuffle.

With very many buckets those rows would be nearly empty. In that case :class:`Post` bundles messages
for adjacent receivers and splits them in an intermediate shuffle, at two extra bytes per hash.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from docketflow.llm.texts import word_spans

_PAYLOAD_FIELDS = {"check": pa.int64(), "doc_id": pa.int64(), "offset": pa.int32()}
# In a bundle, an entry's shard or bucket is stored as a delta (its step) from that of its row.
_FIELDS = {
    "tag": pa.int32(),
    "shard_step": pa.int16(),
    "bucket_step": pa.int16(),
} | _PAYLOAD_FIELDS
MESSAGE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "bucket": pa.int64(), "kind": pa.string()}
    | {name: pa.list_(element_type) for name, element_type in _FIELDS.items()}
)

# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
# The shifts and multipliers of SplitMix64's finaliser.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PREFILTER_SIZE = 1 << 22

Positions = np.ndarray | slice
_ALL_POSITIONS = slice(None)


class Shard:
    """A shard's documents as one word sequence, excluding documents with a null id."""

    def __init__(self, docs: pa.Table, buckets: int) -> None:
        self.number = docs["shard"][0].as_py()
        self._buckets = buckets
        valid_docs = docs.filter(docs["doc_id"].is_valid())
        text = b" ".join(valid_docs["text"].to_pylist())
        word_starts, self._lengths = word_spans(text)
        self._heads, self._tails = _encode_word_keys(text, word_starts, self._lengths)

        text_ends = (
            pc.binary_length(valid_docs["text"]).to_numpy() + np.int64(1)
        ).cumsum()
        self._ids = valid_docs["doc_id"].to_numpy()
        self._bounds = np.append(0, word_starts.searchsorted(text_ends))

    def starts(self, length: int, step: int = 1) -> np.ndarray:
        """Return start positions of ``length``-word windows, with stride ``step`` per document."""
        counts = ((np.diff(self._bounds) - length) // step + 1).clip(0)
        base_offsets = self._bounds[:-1] - step * (counts.cumsum() - counts)
        return base_offsets.repeat(counts) + np.arange(0, step * counts.sum(), step)

    def keys(self, length: int, words: Positions = _ALL_POSITIONS) -> np.ndarray:
        """Return the window key at each position in ``words``; valid only at :meth:`starts`."""
        hashes = _rolling(
            self._hashes(self._heads[words], self._tails[words], words), length
        )
        # The low bits of a polynomial hash are its weakest, so XOR the high bits into them.
        return ((hashes ^ hashes >> 32) % (self._buckets << 32)).view(np.int64)

    def checks(self, length: int, words: Positions = _ALL_POSITIONS) -> np.ndarray:
        """Return a 64-bit check hash for each window in ``words``, independent of its key."""
        hashes = self._hashes(~self._tails[words], self._heads[words], words)
        return _rolling(hashes, length).view(np.int64)

    def windows(self, keys: np.ndarray, positions: np.ndarray) -> pd.DataFrame:
        """Return ``shard``, ``key``, ``doc_id`` and word ``offset`` for each window position."""
        return self._addressed(positions, key=keys[positions])

    def fingerprinted(self, length: int, positions: np.ndarray) -> pd.DataFrame:
        """Return :meth:`windows` with a ``check`` column, hashing only the words they cover.

        ``positions`` must be in ascending order.
        """
        word_counts = np.diff(positions, append=len(self._lengths)).clip(max=length)
        offsets = word_counts.cumsum() - word_counts
        words = (positions - offsets).repeat(word_counts) + np.arange(word_counts.sum())
        keys = self.keys(length, words)
        checks = self.checks(length, words)
        return self._addressed(positions, key=keys[offsets], check=checks[offsets])

    def _addressed(self, positions: np.ndarray, **hashes: np.ndarray) -> pd.DataFrame:
        doc_idx = self._bounds.searchsorted(positions, "right") - 1
        location = {
            "doc_id": self._ids[doc_idx],
            "offset": (positions - self._bounds[doc_idx]).astype("i4"),
        }
        return pd.DataFrame({"shard": self.number} | hashes | location, positions)

    def _hashes(
        self, first: np.ndarray, second: np.ndarray, words: Positions
    ) -> np.ndarray:
        return _mix_in_place(
            _mix_in_place(first + self._lengths[words].view(np.uint64) * _HASH_BASE)
            ^ second
        )


def isin_keys(keys: np.ndarray, lookup_keys: pd.Series) -> np.ndarray:
    """Return a mask of the ``keys`` in ``lookup_keys``. A low-bit prefilter avoids most lookups."""
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[lookup_keys.to_numpy() & _PREFILTER_SIZE - 1] = True
    mask = prefilter[keys & _PREFILTER_SIZE - 1]
    mask[mask] = pd.Index(keys[mask]).isin(lookup_keys)
    return mask


@dataclass(frozen=True)
class Post:
    """Routes messages between shards and buckets, with up to ``bundle`` receivers per row."""

    bundle: int = 1

    @classmethod
    def between(cls, shards: int, buckets: int, max_rows: int) -> "Post":
        """Route directly if a shard would write at most ``max_rows`` per kind, otherwise bundle.

        The bundle size makes a task that splits bundles as large as one that processes a bucket.
        """
        return cls(
            1 if buckets <= max_rows else min(isqrt(shards) + 1, np.iinfo(np.int16).max)
        )

    def pack(self, receiver: str, **kinds: pd.DataFrame) -> pa.Table:
        """Pack entries into ``MESSAGE_SCHEMA`` rows addressed to each ``"shard"`` or ``"bucket"``.

        The entries of a kind have ``shard``, ``key`` and any of ``check``, ``doc_id``, ``offset``.
        """
        tables = (
            self._rows(receiver, kind, entries) for kind, entries in kinds.items()
        )
        return pa.concat_tables(
            [MESSAGE_SCHEMA.empty_table(), *tables], promote_options="default"
        )

    def deliver(self, messages: DataFrame, receiver: str) -> DataFrame:
        """Regroup packed messages into rows with a single receiver, bundled by sender instead."""
        if self.bundle == 1:
            return messages
        (sender,) = {"shard", "bucket"} - {receiver}

        def split_bundles(bundles: pa.Table) -> pa.Table:
            kinds = {}
            for kind in bundles["kind"].unique().to_pylist():
                first_row = pc.index(bundles["kind"], kind).as_py()
                fields = (
                    name
                    for name in _PAYLOAD_FIELDS
                    if bundles[name][first_row].is_valid
                )
                kinds[kind] = unpack_messages(bundles, kind, *fields)
            return self.pack(sender, **kinds)

        bundles = messages.withColumn("senders", floor(col(sender) / self.bundle))
        return bundles.groupBy("senders", receiver).applyInArrow(
            split_bundles, messages.schema
        )

    def _rows(self, bundle_by: str, kind: str, entries: pd.DataFrame) -> pa.Table:
        keys = entries["key"].to_numpy()
        endpoints = {"shard": entries["shard"].to_numpy(), "bucket": keys >> 32}
        fields = {"tag": keys.astype(np.int32)} | {
            n: entries[n] for n in _PAYLOAD_FIELDS if n in entries
        }
        if self.bundle > 1:
            deltas = fields[f"{bundle_by}_step"] = (
                endpoints[bundle_by] % self.bundle
            ).astype(np.int16)
            endpoints[bundle_by] = endpoints[bundle_by] - deltas
        routes = endpoints["shard"] << 32 | endpoints["bucket"]
        order = routes.argsort(kind="stable")
        offsets = np.append(
            np.flatnonzero(np.diff(routes[order], prepend=-1)), len(order)
        )
        first_indices = order[offsets[:-1]]
        columns = {name: ids[first_indices] for name, ids in endpoints.items()}
        for name, values in fields.items():
            columns[name] = pa.ListArray.from_arrays(offsets, np.asarray(values)[order])
        return pa.table(columns | {"kind": pa.repeat(kind, len(first_indices))})


def unpack_messages(messages: pa.Table, kind: str, *fields: str) -> pd.DataFrame:
    """Unpack one message kind into entries with ``shard``, ``key`` and the requested fields."""
    rows = messages.filter(pc.equal(messages["kind"], kind))
    sizes = pc.list_value_length(rows["tag"]).to_numpy()

    def flatten(name: str) -> np.ndarray:
        return pc.list_flatten(rows[name]).to_numpy()

    def decode_ids(endpoint: str) -> np.ndarray:
        base_ids = rows[endpoint].to_numpy().repeat(sizes)
        deltas = flatten(f"{endpoint}_step")
        return base_ids + deltas if len(deltas) else base_ids

    address = {
        "shard": decode_ids("shard"),
        "key": decode_ids("bucket") << 32 | flatten("tag").view("u4"),
    }
    return pd.DataFrame(address | {name: flatten(name) for name in fields}, copy=False)


def _encode_word_keys(
    text: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Encode each word as two uint64 values: its raw bytes if they fit, else its 128-bit hash."""
    uint64_view = np.ndarray(len(text) + 8, "<u8", text + bytes(16), strides=1)
    heads = uint64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    tails = np.zeros_like(heads)
    tail_idx = np.flatnonzero(lengths > 8)
    tails[tail_idx] = uint64_view[starts[tail_idx] + 8] & _BYTE_PREFIX_MASKS.take(
        lengths[tail_idx] - 8, mode="clip"
    )
    long_idx = np.flatnonzero(lengths > 16)
    spans = zip(starts[long_idx].tolist(), (starts + lengths)[long_idx].tolist())
    digests = b"".join(xxhash.xxh3_128_digest(text[start:end]) for start, end in spans)
    heads[long_idx], tails[long_idx] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    return heads, tails


def _mix_in_place(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to the values in place."""
    for shift, multiplier in _HASH_MIX_STEPS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Compute polynomial hashes of all windows by recursively combining half-length windows."""
    if length == 1:
        return words
    step = 1 if length % 2 else length // 2
    prefix_hashes = _rolling(words, length - step)
    suffix_hashes = words if length % 2 else prefix_hashes
    hashes = prefix_hashes[:-step] * pow(_HASH_BASE, step, 1 << 64)
    hashes += suffix_hashes[length - step :]
    return hashes
