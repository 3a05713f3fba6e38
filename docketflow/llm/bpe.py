"""Encode and decode documents with a byte-level BPE vocabulary.

The vocabulary is a ``tokenizers`` JSON file. Its normaliser, pre-tokeniser and decoder are used
unchanged, since tokenisation depends on their Unicode tables. The standard CLIP configuration has
a vectorised Arrow fast path, limited to words that are handled identically in all Unicode versions.
BPE merges are implemented in :mod:`~.merge_tree`.
"""

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from docketflow.llm.merge_tree import NO_SYMBOL, MergeTable
from docketflow.llm.texts import map_batches, encode_utf8

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Approximate text size per encoding batch. BPE runs once per distinct pre-token in a batch.
_TEXT_BATCH_BYTES = 16 << 20
_ID_BATCH_BYTES = 1 << 20
_LISTS_PER_BATCH = 256

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
_END_OF_WORD = re.compile(r"(?<=\S)(?= )")

# Normaliser and pre-tokeniser configuration used by CLIP vocabularies.
_CLIP_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_PIECE},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Cyrillic and Han characters and punctuation that never compose under NFC, and whose
# category and lowercase mapping are the same in every Unicode version.
_PLAIN_WORD = r"\A[!-~À-įĲ-žЀ-џ‐-‧一-龥]*\z"


class Vocabulary:
    """A BPE vocabulary, loaded once on the driver and serialised to the executors with the job.

    Pre-tokens must not span word boundaries, which holds for the GPT-2 and CLIP families.
    Options that would change merge behaviour raise ``ValueError``. If ``path`` is omitted, the
    default vocabulary is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str = "") -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_supported(model, added_tokens)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        id_range = range(max(tokenizer.get_vocab().values()) + 1)
        self._tokens = pa.array(map(tokenizer.id_to_token, id_range), pa.string())

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )
        # Represent each special token as a single placeholder character outside the byte alphabet.
        alphabet = list(
            map(chr, range(ord(max(pre_tokenizers.ByteLevel.alphabet())) + 1))
        )
        self._special = {
            t["content"].encode(): chr(n)
            for n, t in enumerate(added_tokens, len(alphabet))
        }
        self._inner_ids, self._final_ids = (
            np.array(
                [vocab.get(c + end, NO_SYMBOL) for c in alphabet]
                + [t["id"] for t in added_tokens]
            )
            for end in ("", suffix)
        )
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(
            b"(%b)" % (b"|".join(special_patterns) or b"(?!)")
        )
        self._drops_spaces = not self._pieces(b" \t\n\v\f\r")
        self._is_like_clip = (
            (config["normalizer"] or {}).get("normalizers") == _CLIP_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _CLIP_PRE_TOKENIZERS
            and all(token.split() == [token] for token in self._special)
        )

    def encode(self, texts: Iterable[bytes]) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self._is_like_clip:
            return _encode_parts(
                _to_list_array(map(self._words, texts), pa.binary()), self._encode_words
            )
        delimited = pa.array(
            (self._around_special.sub(rb" \1 ", text) for text in texts), pa.binary()
        )
        words = pc.ascii_split_whitespace(delimited.view(pa.string()))
        return _encode_parts(words, self._encode_clip_words)

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode batches of ``doc_id`` and binary ``text`` as ``doc_id`` and ``token_ids``."""
        for batch in _split_batches(batches, _TEXT_BATCH_BYTES):
            ids = self.encode(text.as_py() for text in batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text, keeping special tokens and skipping null or unknown ids."""
        ids = id_lists.flatten().fill_null(NO_SYMBOL).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        token_lists = _build_non_null_lists(
            tokens, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    def _words(self, text: bytes) -> list[bytes]:
        """Split text into special tokens and words that can be encoded independently."""
        parts = self._around_special.split(text)
        words = []
        for segment, special_token in zip_longest(
            parts[::2], parts[1::2], fillvalue=b""
        ):
            if self._drops_spaces:
                words += segment.split()
            else:
                words += map(
                    str.encode, _END_OF_WORD.split(segment.decode(errors="replace"))
                )
            words.append(special_token)
        return words

    def _pieces(self, word: bytes) -> list[str]:
        if word in self._special:
            return [self._special[word]]
        text = word.decode(errors="replace")
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            pretoken for pretoken, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        pretokens = map(self._pieces, words.to_numpy(zero_copy_only=False))
        return _encode_parts(
            _to_list_array(pretokens, pa.string()), self._encode_pieces
        )

    def _encode_clip_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, vectorising pre-tokenisation for those that match ``_PLAIN_WORD``."""
        word_bytes = words.view(pa.binary())
        is_special = pc.is_in(word_bytes, pa.array(self._special.keys(), pa.binary()))
        needs_fallback = pc.or_(
            is_special, pc.invert(pc.match_substring_regex(words, _PLAIN_WORD))
        )
        fallback_words = word_bytes.filter(needs_fallback).to_numpy(
            zero_copy_only=False
        )
        fallback_pretokens = pa.array(
            (" ".join(self._pieces(word)) for word in fallback_words), pa.string()
        )
        plain_pretokens = _clip_pretokenize(pc.if_else(needs_fallback, "", words))
        delimited = pc.replace_with_mask(
            plain_pretokens, needs_fallback, fallback_pretokens
        )
        return _encode_parts(pc.ascii_split_whitespace(delimited), self._encode_pieces)

    def _encode_pieces(self, pretokens: pa.StringArray) -> pa.ListArray:
        lengths = pc.utf8_length(pretokens).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            _joined(pretokens, "").as_py().encode("utf-32-le"), "<u4"
        )
        symbols = self._inner_ids[code_points]
        last_indices = lengths.cumsum()[lengths > 0] - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        merged = self._merges.merge(symbols, lengths)
        return _build_non_null_lists(
            pa.array(merged, pa.int32(), mask=merged == NO_SYMBOL), lengths
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each row's ``text`` without truncation, returning ``doc_id`` and ``token_ids``.

    Special tokens are not added, but any that appear in the text are mapped to their ids. Null and
    empty texts produce empty arrays. Rows are encoded independently with no shuffle, so duplicate
    rows and null ids need no special handling. Other columns are ignored.
    """
    schema = "doc_id long, token_ids array<int>"
    return map_batches(as_binary(docs), vocabulary.encode_batches, schema)


def as_binary(docs: DataFrame) -> DataFrame:
    """Convert documents to the input schema of :meth:`Vocabulary.encode_batches`."""
    return docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text`` for each input row.

    A null array decodes to an empty string, and null or unknown ids are skipped. If the vocabulary
    has no decoder, tokens are joined with spaces. Other columns are ignored.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, _ID_BATCH_BYTES):
            yield batch.append_column("text", vocabulary.decode(batch["token_ids"]))

    tokens = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return tokens.mapInArrow(
        decode_batches, "doc_id long, token_ids array<int>, text string"
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = batch.num_rows // (batch.nbytes // target_bytes + 1) + 1
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _to_list_array(lists: Iterator[list], element_type: pa.DataType) -> pa.ListArray:
    """Convert lists to Arrow in chunks, since Python objects use far more memory."""
    arrays = []
    while chunk := list(islice(lists, _LISTS_PER_BATCH)):
        arrays.append(pa.array(chunk, pa.list_(element_type)))
    return pa.chunked_array(arrays, pa.list_(element_type)).combine_chunks()


def _joined(strings: pa.StringArray, separator: str) -> pa.StringScalar:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings), separator
    )[0]


def _clip_pretokenize(words: pa.StringArray) -> pa.StringArray:
    """Split each plain word into space-delimited pre-tokens in the byte-level alphabet."""
    delimited = pc.replace_substring_regex(pc.utf8_lower(words), _CLIP_PIECE, r"\0 ")
    lines = _joined(pc.ascii_rtrim_whitespace(delimited), "\n").as_buffer()
    # Printable bytes map to themselves; all others map to the next unused code point.
    unused_codes = count(256)
    printable = set(pre_tokenizers.ByteLevel.alphabet())
    alphabet = [
        chr(byte if chr(byte) in printable else next(unused_codes))
        for byte in range(256)
    ]
    alphabet[ord(" ")], alphabet[ord("\n")] = " ", "\n"
    byte_level_text, _ = codecs.charmap_decode(lines, "strict", "".join(alphabet))
    return pc.split_pattern(byte_level_text, "\n").values[: len(words)]


def _encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Concatenate the token ids of each list's parts, encoding each distinct part only once."""
    dict_encoded = parts.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _build_non_null_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths, then drop the nulls from each list."""
    valid_indices = np.flatnonzero(values.is_valid())
    offsets = valid_indices.searchsorted(np.append(0, lengths.cumsum()))
    return pa.ListArray.from_arrays(offsets, values.drop_null())


def _check_supported(model: dict, added_tokens: list[dict]) -> None:
    if model["type"] != "BPE" or set(pre_tokenizers.ByteLevel.alphabet()) - set(
        model["vocab"]
    ):
        raise ValueError("expected a byte-level BPE vocabulary")
    options = [name for name in _UNSUPPORTED_OPTIONS if model[name]]
    options += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if options:
        raise ValueError(
            f"the vocabulary uses unsupported options: {', '.join(options)}"
        )
