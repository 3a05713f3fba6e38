"""Shared helpers for document operators: word splitting, text UDFs and joining results back."""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from docketflow.functions.columns import ColumnOrName, apply_arrow_udf, or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Batches = Iterator[pa.RecordBatch]

# Slices are large enough to amortise the overhead of a vectorized call, and small enough for the
# arrays to fit in the CPU cache. Even an empty text takes up space, hence the minimum size.
_SLICE_BYTES, _LEAST_TEXT_BYTES = 1 << 17, 1 << 8


def has_word(text: ColumnOrName) -> Column:
    """Return whether the text contains a word; false if it is null, empty or only whitespace."""
    return or_empty(text).rlike(WORD_PATTERN)


def extract_words(text: ColumnOrName) -> Column:
    """Extract the words of a text, in order."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def split_lines(text: ColumnOrName) -> Column:
    """Split a text into lines; an empty text yields one empty line."""
    return split(or_empty(text), "\n")


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode a text as UTF-8. ``bytes.split`` gives its words; ``bytes.lower`` affects only A-Z."""
    return or_empty(text).cast("binary")


def apply_text_udf(
    function: Callable[[Any], Any], return_type: str, vectorized: bool = False
) -> Column:
    """Apply a Python function to the bytes of ``text``; ``return_type`` is a DDL string.

    A ``vectorized`` function takes a small batch of whole texts and returns one result per text.
    """
    udf_function = partial(_apply_in_slices, function) if vectorized else function
    return apply_arrow_udf(
        udf_function, encode_utf8("text"), DataType.fromDDL(return_type), vectorized
    )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run a memory-intensive transform with ``mapInArrow``, releasing memory when each task ends.

    Workers are reused across tasks, and Arrow would otherwise retain its peak allocation while idle.
    """

    def run(batches: Batches) -> Batches:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(array(value), body)[0]


def document_key() -> Column:
    """Build a compact join key that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the array column of ``results`` onto ``docs``, defaulting to an empty array.

    ``results`` has two columns: a unique :func:`document_key` and the array.
    """
    _, result_column = results.columns
    join_key = f"key_{uuid.uuid4().hex}"
    keyed = docs.drop(result_column).withColumn(join_key, document_key())
    joined = keyed.join(results.toDF(join_key, result_column), join_key, "left").drop(
        join_key
    )
    return joined.withColumn(result_column, coalesce(result_column, array()))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word, in bytes."""
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, in order, and the index of each word's source text."""
    # Arrow would emit empty words for blank texts and for leading or trailing whitespace.
    stripped = pa.array([text.strip() or None for text in texts], pa.large_binary())
    word_lists = pc.ascii_split_whitespace(stripped.view(pa.large_string()))
    return (
        word_lists.flatten().view(pa.large_binary()),
        word_lists.value_parent_indices().to_numpy(),
    )


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each word's dictionary index and the dictionary of distinct words."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def in_repeated_trigram(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text.

    ``word_ids`` are the indices from :func:`dictionary_encode_words`.
    """
    # A trigram can only repeat if each of its words does.
    is_repeated = np.bincount(word_ids)[word_ids] > 1
    starts = np.flatnonzero(
        (text_ids[:-2] == text_ids[2:])
        & is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
    )
    trigram_keys = combine_indices(
        text_ids[starts], word_ids[starts], word_ids[starts + 1], word_ids[starts + 2]
    )
    starts = starts[occurrence_counts(trigram_keys) > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[starts] = mask[starts + 1] = mask[starts + 2] = True
    return mask


def combine_indices(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine parallel index arrays into one collision-free integer key per position."""
    keys = first.astype(np.int64)
    for indices in others:
        base = int(indices.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base > np.iinfo(np.int64).max:
            _, keys = np.unique(keys, return_inverse=True)
        keys = keys * base + indices
    return keys


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    value_ids = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(value_ids)[value_ids]


def batch_slices(texts: pa.Array) -> list[slice]:
    """Return slices that split a batch of texts into sub-batches of about ``_SLICE_BYTES``."""
    cumulative_bytes = np.maximum(
        pc.binary_length(texts).to_numpy(), _LEAST_TEXT_BYTES
    ).cumsum()
    starts = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1))
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def _apply_in_slices(function: Callable[[list[bytes]], list], texts: pa.Array) -> list:
    return [
        result
        for batch_slice in batch_slices(texts)
        for result in function(texts[batch_slice].to_pylist())
    ]
