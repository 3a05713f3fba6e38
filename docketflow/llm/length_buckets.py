"""Batch sequences by length, using bucket boundaries that minimise padding."""

from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dense_rank,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    rank,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from docketflow.functions.columns import ColumnOrName, as_column
from docketflow.llm.bpe import Vocabulary, as_binary
from docketflow.llm.texts import map_batches, extract_words
from docketflow.operators.ordered import with_running_scans, total
from docketflow.session import checkpoint

# Unique key of a sequence. `version` is a document hash, needed as `doc_id` may not be unique.
_SEQUENCE_KEY = ["doc_id", "version", "token_start"]
_SEQUENCE_SCHEMA = pa.schema(
    dict.fromkeys([*_SEQUENCE_KEY, "n_tokens"], pa.int64()) | {"ids": pa.binary()}
)
_PADDED_SCHEMA = "input_ids array<int>, attention_mask binary"
# Each bucket is sorted in slices (window partitions) of about this many tokens.
_TOKENS_PER_SLICE = 1 << 20
_SEQUENCES_PER_CHUNK = 256


def optimal_boundaries(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return up to ``num_buckets`` padded lengths that minimise total padding, in ascending order.

    ``histogram`` maps each length to its sequence count. Uses dynamic programming: ``cost[k, j]``
    is the minimum padded size of the ``j`` shortest lengths in ``k`` buckets, taken over all start
    positions of the last bucket.
    """
    lengths = sorted(histogram)
    num_buckets = min(num_buckets, len(lengths))
    cumulative_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)]
    )
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    split_points = np.zeros_like(cost)
    for j, length in enumerate(lengths, 1):
        candidates = cost[:-1, :j] + length * (
            cumulative_counts[j] - cumulative_counts[:j]
        )
        cost[1:, j], split_points[1:, j] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )

    boundaries, j = [], len(lengths)
    for k in range(num_buckets, 0, -1):
        boundaries.append(lengths[j - 1])
        j = split_points[k, j]
    return boundaries[::-1]


def batch_by_length(
    docs: DataFrame,
    n_tokens: ColumnOrName | None = None,
    max_length: int = 4096,
    num_buckets: int = 16,
    token_budget: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to a padded batch of at most ``token_budget`` tokens.

    Batches are planned from lengths only; use :func:`pack_token_ids` to also populate them.
    ``n_tokens`` gives each document's length, such as the size of its token id array. If it is
    omitted, a ``text`` column is required and its word count is used. Documents longer than
    ``max_length`` are split into multiple sequences.

    Returns one row per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``, the
    bucket's ``padded_length``, ``batch_id`` and ``slot`` (the position in the batch). All indices
    are 0-based, and other columns are ignored. Only the last batch of a bucket may be partial.
    ``seed`` randomises the order within each bucket, independently of input partitioning.

    A document with a zero, null or negative token count produces one row with a null bucket and
    batch. Duplicate rows are dropped, and null ids are batched like any other id.

    The length histogram covers all documents and has at most ``max_length`` entries.
    """
    _validate_batch_params(max_length, num_buckets, token_budget)
    length = F.size(extract_words("text")) if n_tokens is None else as_column(n_tokens)
    doc_hash = xxhash64("text") if "text" in docs.columns else lit(0)
    doc_lengths = docs.select(
        "doc_id", doc_hash.alias("version"), length.cast("long").alias("total")
    )
    token_count = greatest("total", lit(0))
    starts = F.sequence(lit(0), greatest(token_count - 1, lit(0)), lit(max_length))
    sequences = doc_lengths.withColumn("token_start", explode(starts)).select(
        "doc_id",
        xxhash64("version", token_count).alias("version"),
        "token_start",
        least(token_count - col("token_start"), lit(max_length)).alias("n_tokens"),
    )
    return _assign_batches(sequences, num_buckets, token_budget, seed)


def pack_token_ids(
    docs: DataFrame,
    max_length: int = 4096,
    num_buckets: int = 16,
    token_budget: int = 65536,
    seed: int = 0,
    pad_id: int = 0,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Build batches as in :func:`batch_by_length` and populate them from ``token_ids``.

    If ``vocabulary`` is given, ``text`` is tokenised instead, in the same pass that splits the ids.

    Each sequence also gets ``input_ids``, padded to ``padded_length`` with ``pad_id``, and an
    ``attention_mask`` with one byte per position: 1 for a token and 0 for padding. Nothing is
    truncated: a document's sequences, ordered by ``token_start``, contain all of its ids. The ids
    are shuffled once, as two bytes each where they fit, and are output in runs of consecutive slots.

    Null token ids are dropped. A document with no tokens produces one empty row with a null batch.
    Duplicate rows are dropped, and other columns are ignored.
    """
    _validate_batch_params(max_length, num_buckets, token_budget)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vocabulary.encode_batches(batches) if vocabulary else batches:
            documents = zip(batch["doc_id"].to_pylist(), batch["token_ids"])
            rows = dict.fromkeys(
                row for doc in documents for row in _cut(*doc, max_length)
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(rows), pa.struct(_SEQUENCE_SCHEMA))
            )

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SEQUENCES_PER_CHUNK):
                yield _pad_sequences(batch.slice(start, _SEQUENCES_PER_CHUNK), pad_id)

    ids = coalesce(col("token_ids").cast("array<int>"), array()).alias("token_ids")
    documents = (
        as_binary(docs) if vocabulary else docs.select(col("doc_id").cast("long"), ids)
    )
    sequences = map_batches(
        documents, split_documents, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    batched = _assign_batches(sequences, num_buckets, token_budget, seed)
    schema = StructType(
        batched.drop("ids").schema.fields + StructType.fromDDL(_PADDED_SCHEMA).fields
    )
    return map_batches(batched, pad_batches, schema)


def _validate_batch_params(
    max_length: int, num_buckets: int, token_budget: int
) -> None:
    if not (0 < max_length <= token_budget and num_buckets > 0):
        raise ValueError(
            "expected 0 < max_length <= token_budget and at least one bucket"
        )


def _assign_batches(
    sequences: DataFrame, num_buckets: int, token_budget: int, seed: int
) -> DataFrame:
    """Deduplicate sequences and assign each a bucket, padded length, batch and slot."""
    sequences = checkpoint(sequences)
    non_empty = sequences.where("n_tokens > 0")
    lengths = checkpoint(non_empty.select(*_SEQUENCE_KEY, "n_tokens").distinct())
    histogram = dict(lengths.groupBy("n_tokens").count().collect())

    boundaries = optimal_boundaries(histogram, num_buckets)
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)), list(histogram.values())
    )
    batch_offsets = [
        0,
        *accumulate(-(-int(n) // size) for n, size in zip(bucket_sizes, batch_sizes)),
    ]
    num_slices = [
        int(n) * length // _TOKENS_PER_SLICE + 1
        for n, length in zip(bucket_sizes, boundaries)
    ]

    # Each bucket is sorted by hash, so equal hash ranges give evenly sized slices. A sequence's
    # position in its bucket is its rank within its slice plus the row count of preceding slices.
    bucket = F.size(
        F.filter(
            _long_array_literal(boundaries), lambda boundary: boundary < col("n_tokens")
        )
    )
    sort_key = shiftrightunsigned(xxhash64(lit(seed), *_SEQUENCE_KEY), 11) / 2.0**53

    def assign_slices(df: DataFrame) -> DataFrame:
        slice_id = floor(
            col("shuffled") * get(_long_array_literal(num_slices), "bucket")
        )
        return df.withColumns({"bucket": bucket, "shuffled": sort_key}).withColumn(
            "slice", slice_id
        )

    slice_sizes = assign_slices(lengths).groupBy("bucket", "slice").count()
    slice_ends = with_running_scans(
        slice_sizes, ["bucket"], ["slice"], end=total("count")
    )
    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        "shuffled", *_SEQUENCE_KEY
    )
    rank_cols = {
        "before": col("end") - col("count") + dense_rank().over(slice_window) - 1,
        "is_repeat": row_number().over(slice_window) > rank().over(slice_window),
    }
    ranked = (
        assign_slices(non_empty)
        .join(slice_ends, ["bucket", "slice"])
        .withColumns(rank_cols)
    )

    position = col("before")
    batch_size = get(_long_array_literal(batch_sizes), "bucket")
    batched = ranked.where("NOT is_repeat").select(
        *sequences.columns,
        "bucket",
        get(_long_array_literal(boundaries), "bucket").alias("padded_length"),
        (
            get(_long_array_literal(batch_offsets), "bucket")
            + floor(position / batch_size)
        ).alias("batch_id"),
        (position % batch_size).alias("slot"),
    )
    empty = sequences.where("n_tokens = 0").distinct()
    return batched.unionByName(empty, allowMissingColumns=True).drop("version")


def _cut(
    doc_id: int | None, token_ids: pa.ListScalar, max_length: int
) -> Iterator[tuple]:
    """Split a document into ``_SEQUENCE_SCHEMA`` rows, with the token ids packed as bytes."""
    ids = token_ids.values.drop_null().to_numpy()
    doc_hash = xxhash.xxh3_64_intdigest(ids) >> 1
    packed = ids.astype("<i4" if (ids >> 16).any() else "<u2")
    for start in range(0, max(len(ids), 1), max_length):
        sequence = packed[start : start + max_length]
        yield doc_id, doc_hash, start, len(sequence), sequence.tobytes()


def _pad_sequences(batch: pa.RecordBatch, pad_id: int) -> pa.RecordBatch:
    offsets = np.append(0, batch["padded_length"].fill_null(0).to_numpy().cumsum())
    ids = np.full(offsets[-1], pad_id, np.int32)
    mask = np.zeros(offsets[-1], bool)
    for start, count, packed in zip(
        offsets, batch["n_tokens"].to_pylist(), batch["ids"].to_pylist()
    ):
        token_span = slice(start, start + count)
        ids[token_span] = np.frombuffer(
            packed, "<u2" if len(packed) == 2 * count else "<i4"
        )
        mask[token_span] = True
    masks = pa.array(
        (mask[start:end].tobytes() for start, end in pairwise(offsets)), pa.binary()
    )
    return (
        batch.drop_columns("ids")
        .append_column("input_ids", pa.ListArray.from_arrays(offsets, ids))
        .append_column("attention_mask", masks)
    )


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<long>")
