"""Match any number of phrases against a corpus without shuffling its words.

Each task hashes candidate substrings with vectorized operations and prefilters them with a
bounded-size :class:`Sieve`. Spark then joins only the remaining candidates with the phrases. A
larger phrase set can raise the prefilter's false positive rate, but never affects correctness.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright, shiftrightunsigned
from pyspark.sql.types import LongType

from docketflow.functions.columns import ColumnOrName, apply_arrow_udf

# An odd multiplier (2**64 divided by the golden ratio) and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_IS_ASCII_WORD_CHAR = np.array(
    [chr(code).isalnum() or chr(code) == "_" for code in range(128)]
)
# The filter uses 64 to 128 bits per hash, capped at 2**26 bits (8 MB) in total.
_SPARE_BITS, _MAX_BITS = 6, 26


def phrase_hash(phrase: ColumnOrName) -> Column:
    """Hash a phrase with the same function that :class:`HashedText` uses for substrings."""
    return apply_arrow_udf(_polynomial_hash, phrase, LongType())


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter, with no false negatives and few false positives."""

    bits: int
    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "Sieve | None":
        """Build a filter from the ``hash`` column (scanned twice), or return None if empty."""
        if not (count := hashes.count()):
            return None
        bits = min(count.bit_length() + _SPARE_BITS, _MAX_BITS)
        bit_indices = hashes.select(shiftrightunsigned("hash", 64 - bits).alias("cell"))
        by_word = bit_indices.groupBy(shiftright("cell", 6))
        word_indices, bitmasks = by_word.agg(
            expr("bit_or(shiftleft(1L, int(cell & 63)))")
        ).toArrow()
        words = np.zeros(1 << bits - 6, np.int64)
        words[word_indices.to_numpy()] = bitmasks.to_numpy()
        return cls(bits, words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        bit_indices = (hashes >> 64 - self.bits).view(np.int64)
        return (self.words[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


class HashedText:
    """A text's word offsets (``starts``, ``ends``) and prefix hashes for fast substring hashing.

    A word is a run of letters, digits and underscores. Offsets are in code points.
    """

    def __init__(self, codes: np.ndarray) -> None:
        is_word_char = _IS_ASCII_WORD_CHAR.take(codes, mode="clip")
        is_non_ascii = codes > 127
        is_word_char[is_non_ascii] = np.strings.isalnum(codes[is_non_ascii].view("<U1"))
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self._powers, self._inverses = (
            _powers(base, len(codes)) for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        self._sums = np.append(np.uint64(0), (codes * self._powers[1:]).cumsum())

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` substring."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def spliced(
        self,
        left_spans: Iterable[np.ndarray],
        separator: str,
        right_spans: Iterable[np.ndarray],
    ) -> np.ndarray:
        """Hash each pair of left and right substrings joined by ``separator``."""
        starts, ends = left_spans
        suffix_hashes = self.hashes(*right_spans) * pow(
            _HASH_BASE, len(separator), 1 << 64
        ) + _polynomial_hash(separator) % (1 << 64)
        return self.hashes(starts, ends) + suffix_hashes * self._powers[ends - starts]


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def iter_text_chunks(texts: Iterable[str], chunk_size: int) -> Iterator[str]:
    """Yield the texts' lines in chunks, each ending with the line that reaches ``chunk_size``."""
    buffer, remaining = [], chunk_size
    for text in texts:
        start = 0
        while len(text) - start >= remaining:
            end = text.find("\n", start + remaining) % (len(text) + 1)
            yield "\n".join([*buffer, text[start:end]])
            buffer, remaining, start = [], chunk_size, end + 1
        buffer.append(text[start:])
        remaining -= len(buffer[-1])
    yield "\n".join(buffer)


def _powers(base: int, max_exponent: int) -> np.ndarray:
    factors = np.full(max_exponent + 1, base, np.uint64)
    factors[0] = 1
    return factors.cumprod()


def _polynomial_hash(phrase: str) -> int:
    """Return the signed 64-bit polynomial hash of the code points, with base ``_HASH_BASE``."""
    value = 0
    for character in reversed(phrase):
        value = (value + ord(character)) * _HASH_BASE % (1 << 64)
    return value - (value >> 63 << 64)
