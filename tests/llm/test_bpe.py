import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from docketflow.llm import bpe
from docketflow.llm.merge_tree import NO_SYMBOL, MergeTable, SegmentTrees
from docketflow.llm.queries import token_round_trip
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, read_sample_texts

BYTE_VOCABULARY = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_bpe_merge(symbols, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
    ]:
        rank, position = min(candidates)
        symbols = [*symbols[:position], merges[rank][2], *symbols[position + 2 :]]
    return symbols


def test_segment_tree_roots_hold_minimum_after_point_updates():
    rng = np.random.default_rng(1)
    leaves = rng.integers(100, size=(5, 16))
    rows = np.arange(5)
    trees = SegmentTrees(leaves.flatten(), 16)
    for _ in range(200):
        positions = rng.integers(16, size=5)
        values = rng.integers(100, size=5)
        leaves[rows, positions] = values
        trees.update(positions[0], values[0])
        trees.update((rows * 16 + positions)[1:], values[1:])
        assert trees.roots.tolist() == leaves.min(axis=1).tolist()


def test_merges_leftmost_lowest_rank_pair_first():
    rng = random.Random(2)
    for _ in range(40):
        merges = [
            (rng.randrange(merged_id), rng.randrange(merged_id), merged_id)
            for merged_id in range(2, 14)
        ]
        rng.shuffle(merges)
        sequences = [rng.choices([0, 1], k=rng.randint(1, 40)) for _ in range(30)]
        merged = MergeTable(merges).merge(
            np.concatenate(sequences), np.array([*map(len, sequences)])
        )
        expected = [
            symbol
            for sequence in sequences
            for symbol in reference_bpe_merge(sequence, merges)
        ]
        assert merged[merged != NO_SYMBOL].tolist() == expected


@pytest.mark.parametrize("name", [bpe.DEFAULT_VOCABULARY, BYTE_VOCABULARY])
def test_random_unicode_encoding_and_decoding_match_reference(name):
    rng = random.Random(3)
    vocabulary = bpe.Vocabulary(get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *"   \n\t\x1c\x85\xa0̸́'sΣİ1<|>",
        "'LL",
        "aaaa",
        "The",
        "<|endoftext|>",
    ]
    for _ in range(40):
        rare_chars = [
            chr(rng.choice([rng.randrange(0xD800), 0x1F000 + n])) for n in range(30)
        ]
        texts = [
            "".join(rng.choices(fragments * 3 + rare_chars, k=n % 30))
            for n in range(100)
        ]
        ids = vocabulary.encode(text.encode() for text in texts)
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert ids.to_pylist() == expected
        decoded = [
            reference.decode(token_ids, skip_special_tokens=False)
            for token_ids in expected
        ]
        assert vocabulary.decode(ids[7:]).to_pylist() == decoded[7:]
    assert vocabulary.encode([b""]).to_pylist() == [[]]


def test_encoding_matches_reference_for_all_plain_word_characters():
    path = get_tokenizer_path(bpe.DEFAULT_VOCABULARY)
    rng = random.Random(4)
    vocabulary = bpe.Vocabulary(path)
    reference = Tokenizer.from_file(path)
    all_chars = pa.array(map(chr, range(0xD800)))
    plain_chars = all_chars.filter(
        pc.match_substring_regex(all_chars, bpe._PLAIN_WORD)
    ).to_pylist()
    texts = [f"{char} A{char}a 1{char}1 .{char}. '{char}{char}" for char in plain_chars]
    texts += [
        "".join(rng.choices([*plain_chars[:420], *"''sLl  " * 40], k=40))
        for _ in range(500)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        vocabulary._is_like_clip
        and vocabulary.encode(map(str.encode, texts)).to_pylist() == expected
    )
    # This synthetic input is deliberately invalid UTF-8.
    assert vocabulary.encode([b"a\xe7b \xc3"]) == vocabulary.encode(["a�b �".encode()])
    assert vocabulary.encode([]).to_pylist() == []


def test_round_trip_preserves_edge_case_and_long_texts(spark):
    vocabulary = bpe.Vocabulary(get_tokenizer_path(BYTE_VOCABULARY))
    texts = [*EDGE_CASE_TEXTS, "ab" * 5000, "many words " * 100_000]
    rows = [(None, "x"), (-1, "x"), (-1, "x"), *enumerate(texts)]
    encoded = bpe.encode_texts(
        frame(spark, rows).selectExpr("*", "1 AS token_ids"), vocabulary
    )
    decoded = bpe.decode_tokens(encoded, vocabulary).select("doc_id", "text").collect()
    assert sorted(map(repr, map(tuple, decoded))) == sorted(
        repr((doc_id, text or "")) for doc_id, text in rows
    )


def test_handles_invalid_token_ids_and_empty_input(spark):
    vocabulary = bpe.Vocabulary(get_tokenizer_path(BYTE_VOCABULARY))
    rows = [(1, None), (2, [0, None, -1, 10**6, 1])]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert [row.text for row in bpe.decode_tokens(encoded, vocabulary).collect()] == [
        "",
        '!"',
    ]
    assert bpe.encode_texts(frame(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_merge_options(tmp_path):
    tokenizer_config = json.loads(Path(get_tokenizer_path(BYTE_VOCABULARY)).read_text())
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary(str(tmp_path / "changed.json"))


def test_report_matches_reference_on_sample_documents(spark, samples):
    reference = Tokenizer.from_file(get_tokenizer_path(bpe.DEFAULT_VOCABULARY))
    expected = []
    for doc_id, text in read_sample_texts(samples / "sf0.001"):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(
        token_round_trip(spark, str(samples / "sf0.001")).collect()
    ) == sorted(expected)
