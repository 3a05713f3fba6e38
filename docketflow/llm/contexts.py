"""Extract lexical context patterns around mentions and count their occurrences around any word.

A pattern uses ``{}`` as the placeholder for the mention, as in ``me at {}``. Patterns are
lowercased, collapse digit runs to ``0`` and whitespace runs to one space, and never span lines.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.phrases import (
    HashedText,
    Sieve,
    code_points,
    iter_text_chunks,
    phrase_hash,
)
from docketflow.llm.texts import map_batches, encode_utf8
from docketflow.session import checkpoint

SLOT = "{}"

# Context window sizes, as (words before the slot, words after the slot).
_WINDOW_SHAPES = ((1, 0), (2, 0), (1, 1), (0, 1), (0, 2))
_WORD_BEFORE = re.compile(r"\w+\W*")
_WORD_AFTER = re.compile(r"\W*+\w+")
_DIGITS = re.compile(r"[0-9]+")
_BLANKS = re.compile(r"[ \t\r\v\f]+")
_CHARS_PER_CHUNK = 1 << 16


class Context(NamedTuple):
    """A ``pattern`` and its ``cue``: the slot plus an adjacent word, shared by longer patterns."""

    pattern: str
    cue: str


def extract_contexts(text_before: str, text_after: str) -> list[Context]:
    """Extract patterns of up to two words from the same-line text before and after a mention."""
    left_words = _WORD_BEFORE.findall(_normalize(text_before))
    right_words = _WORD_AFTER.findall(_normalize(text_after))
    return [
        Context(
            "".join(
                [*left_words[len(left_words) - n_left :], SLOT, *right_words[:n_right]]
            ),
            left_words[-1] + SLOT if n_left else SLOT + right_words[0],
        )
        for n_left, n_right in _WINDOW_SHAPES
        if n_left <= len(left_words) and n_right <= len(right_words)
    ]


def count_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count corpus ``occurrences`` of each distinct ``pattern``, with any one word in its slot."""
    hashed = checkpoint(patterns.withColumn("hash", phrase_hash("pattern")))
    if (prefilter := Sieve.of(hashed)) is None:
        return hashed.selectExpr("pattern", "0L AS occurrences")

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py().decode(errors="replace") for text in batch["text"])
            chunks = iter_text_chunks(texts, _CHARS_PER_CHUNK)
            candidates = [
                h[prefilter.passes(h)]
                for chunk in chunks
                for h in _pattern_hashes(chunk)
            ]
            hashes, counts = np.unique(
                np.concatenate(candidates).view(np.int64), return_counts=True
            )
            yield pa.record_batch({"hash": hashes, "count": counts})

    partial_counts = map_batches(
        docs.select(encode_utf8("text").alias("text")),
        count_hashes,
        "hash long, count long",
    )
    totals = partial_counts.groupBy("hash").agg(F.sum("count").alias("occurrences"))
    return checkpoint(
        hashed.join(totals, "hash", "left").fillna({"occurrences": 0}).drop("hash")
    )


def _normalize(text: str) -> str:
    return _BLANKS.sub(" ", _DIGITS.sub("0", text.lower()))


_NORMALIZED_ASCII = code_points("".join(_normalize(chr(code)) for code in range(128)))


def _pattern_hashes(chunk: str) -> Iterator[np.ndarray]:
    """Yield the hashes of the patterns around each word in ``chunk``, one array per window shape."""
    codes = code_points(chunk.lower())
    codes = np.where(codes < 128, _NORMALIZED_ASCII.take(codes, mode="clip"), codes)
    continues_run = (np.diff(codes, prepend=0) == 0) & (
        (codes == ord("0")) | (codes == ord(" "))
    )
    hashed_text = HashedText(codes[~continues_run])
    for n_left, n_right in _WINDOW_SHAPES:
        count = max(len(hashed_text.starts) - n_left - n_right, 0)
        left_spans = hashed_text.starts[:count], hashed_text.starts[n_left:][:count]
        right_spans = (
            hashed_text.ends[n_left:][:count],
            hashed_text.ends[n_left + n_right :][:count],
        )
        yield hashed_text.spliced(left_spans, SLOT, right_spans)
