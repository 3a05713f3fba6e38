"""Passage-level feature extraction from character, word and repetition statistics."""

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketflow.llm.texts import (
    occurrence_counts,
    in_repeated_trigram,
    split_words,
    dictionary_encode_words,
)

# Two extra classes cover the remaining ASCII bytes and all non-ASCII bytes.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES, 2) if chr(byte) in chars), byte >> 7
    )
    for byte in range(256)
)
_BYTE_BINS = len(_CHAR_CLASSES) + 2
_LENGTH_BINS = 16
_VOCABULARY_BINS = 32
_FREQUENCY_BINS = 8
# Multiply-shift hashing maps byte pairs to 2**7 bins. The multiplier must be odd.
_PAIR_BINS = 128
_PAIR_SHIFT = 32 - 7
_PAIR_MULTIPLIER = np.uint32(0x9E3779B1)

NUM_FEATURES = (
    _BYTE_BINS
    + _PAIR_BINS
    + _LENGTH_BINS
    + _VOCABULARY_BINS
    + _FREQUENCY_BINS
    + 2
    + 2
    + 1
)


def passage_features(texts: list[bytes], passage_words: int) -> list[np.ndarray]:
    """Return one matrix per text, with a row of ``NUM_FEATURES`` values in [0, 1] per passage.

    Each full text is split evenly into passages of at most ``passage_words`` words. Features are
    histograms of byte classes, hashed character bigrams, word lengths, hashed words, word
    frequencies, consecutive duplicate words and words in trigrams repeated within the text, plus
    the passage's fill ratio. A text with no words yields a single row of zeros. Each text's
    features are independent of the rest of the batch.
    """
    words, text_ids = split_words(texts)
    n_words = np.bincount(text_ids, minlength=len(texts))
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    passage_offsets = n_passages.cumsum() - n_passages
    total_passages = n_passages.sum()
    positions = np.arange(len(words)) - (n_words.cumsum() - n_words)[text_ids]
    passage_ids = (
        passage_offsets[text_ids]
        + positions * n_passages[text_ids] // n_words[text_ids]
    )

    word_ids, vocab = dictionary_encode_words(words)
    hashes = np.fromiter(
        map(zlib.crc32, vocab.to_numpy(zero_copy_only=False)), np.int64
    )
    lengths = pc.binary_length(words).to_numpy()
    byte_classes = np.frombuffer(
        _joined(words, b"").translate(_BYTE_TO_CLASS), np.uint8
    )

    def histogram(
        values: np.ndarray, bins: int, values_per_word: np.ndarray | None = None
    ) -> np.ndarray:
        bin_ids = (
            passage_ids * bins
            if values_per_word is None
            else (passage_ids * bins).repeat(values_per_word)
        )
        bin_ids += np.minimum(values, bins - 1)
        counts = np.bincount(bin_ids, minlength=total_passages * bins).reshape(
            total_passages, bins
        )
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    proportions = [
        histogram(byte_classes, _BYTE_BINS, lengths),
        histogram(_hash_byte_pairs(words, lengths, text_ids), _PAIR_BINS, lengths + 1),
        histogram(lengths - 1, _LENGTH_BINS),
        histogram((hashes % _VOCABULARY_BINS)[word_ids], _VOCABULARY_BINS),
        histogram(
            occurrence_counts(passage_ids * len(vocab) + word_ids) - 1, _FREQUENCY_BINS
        ),
        histogram((np.diff(word_ids, prepend=-1) == 0) & (positions > 0), 2),
        histogram(in_repeated_trigram(word_ids, text_ids), 2),
        np.bincount(passage_ids, minlength=total_passages)[:, None] / passage_words,
    ]
    # The square root keeps letter frequencies from dominating rare punctuation.
    features = np.sqrt(np.hstack(proportions), dtype=np.float32)
    return [
        features[offset : offset + size]
        for offset, size in zip(passage_offsets, n_passages)
    ]


def randomize_letters(text: bytes) -> bytes | None:
    """Replace a-z with random letters. Return None unless they make up over half of the bytes."""
    codes = np.frombuffer(text, np.uint8)
    is_letter = (codes >= ord("a")) & (codes <= ord("z"))
    if 2 * np.count_nonzero(is_letter) <= len(codes):
        return None
    letters = np.random.default_rng(zlib.crc32(text)).integers(
        26, size=len(codes), dtype=np.uint8
    )
    return np.where(is_letter, letters + ord("a"), codes).tobytes()


def _hash_byte_pairs(
    words: pa.Array, lengths: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the hash bin of the bigram starting at each word byte and each trailing space."""
    codes = np.frombuffer(_joined(words, b" ").lower() + b"  ", np.uint8)
    space_offsets = (lengths + 1).cumsum() - 1
    size = lengths.sum() + len(words)
    first_bytes = codes[:size]
    second_bytes = codes[1 : size + 1].astype(np.uint32)
    # End each text with two spaces so that bigrams never cross into the next text.
    second_bytes[space_offsets[np.diff(text_ids, append=-1) != 0]] = ord(" ")
    return (second_bytes * 256 + first_bytes) * _PAIR_MULTIPLIER >> _PAIR_SHIFT


def _joined(words: pa.Array, separator: bytes) -> bytes:
    all_words = pa.LargeListArray.from_arrays([0, len(words)], words)
    return pc.binary_join(all_words, pa.scalar(separator, words.type))[0].as_py()
