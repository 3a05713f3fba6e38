import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docketflow.llm.texts import word_spans
from docketflow.llm.word_shards import Post, Shard, isin_keys, unpack_messages

# Words that differ only by a null byte, or on either side of an 8- or 16-byte boundary.
WORDS = [
    b"a",
    b"a\0",
    *(b"x" * size + end for size in (7, 8, 15, 16) for end in (b"a", b"b")),
]
TEXTS = st.lists(st.lists(st.sampled_from(WORDS), max_size=12), min_size=1, max_size=5)


@settings(deadline=None)
@given(st.binary(max_size=40))
def test_word_spans_match_bytes_split(text):
    assert [
        text[start : start + size] for start, size in zip(*word_spans(text))
    ] == text.split()


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7), st.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, length, step):
    texts = [*texts, [b"a", *texts[0]]]
    rows = [
        {"shard": 0, "doc_id": n, "text": b" \n".join(words)}
        for n, words in enumerate(texts)
    ]
    shard = Shard(pa.Table.from_pylist(rows), buckets=1000)
    actual = shard.windows(shard.keys(length), shard.starts(length, step))
    expected = {
        (doc_id, offset): tuple(words[offset : offset + length])
        for doc_id, words in enumerate(texts)
        for offset in range(0, len(words) - length + 1, step)
    }
    assert list(zip(actual["doc_id"], actual["offset"])) == list(expected)
    for hashes in (actual["key"], shard.checks(length)[actual.index]):
        pairs = set(zip(hashes, expected.values()))
        assert len(pairs) == len(set(hashes)) == len(set(expected.values()))


@settings(deadline=None)
@given(st.sets(st.integers(0, 53)), st.integers(1, 7))
def test_window_subset_hashes_match_full_shard_hashes(selected_offsets, length):
    text = b" ".join(b"%d" % number**7 for number in range(60))
    shard = Shard(pa.table({"shard": [0], "doc_id": [1], "text": [text]}), buckets=1000)
    offsets = np.array(sorted(selected_offsets), np.int64)
    actual = shard.fingerprinted(length, offsets)
    assert np.array_equal(actual["key"], shard.keys(length)[offsets])
    assert np.array_equal(actual["check"], shard.checks(length)[offsets])


def test_isin_keys_distinguishes_keys_with_same_low_bits():
    keys = np.array([5, 5 + (1 << 40), 6])
    assert isin_keys(keys, pd.Series([5, 7])).tolist() == [True, False, False]


def test_pack_emits_one_row_per_shard_and_bucket():
    entries = [(1, 2**32 - 1, 7), (0, 2**32 + 4, 8), (1, 3, 9)]
    packed = Post().pack(
        "bucket", hit=pd.DataFrame(entries, columns=["shard", "key", "doc_id"])
    )
    assert packed.num_rows == 2
    assert sorted(
        unpack_messages(packed, "hit", "doc_id").itertuples(index=False)
    ) == sorted(entries)


def test_message_size_per_shard_stays_bounded_as_corpus_grows():
    rng, sizes = np.random.default_rng(1), []
    for num_shards in (128, 16_000, 250_000, 25_000_000):
        keys = rng.integers(num_shards // 4 << 32, size=700_000)
        router = Post.between(num_shards, num_shards // 4, max_rows=4096)
        packed = router.pack(
            "bucket", probe=pd.DataFrame({"shard": num_shards - 1, "key": keys})
        )
        assert np.array_equal(
            np.sort(unpack_messages(packed, "probe")["key"]), np.sort(keys)
        )
        assert packed.num_rows <= 4096
        sizes.append(packed.nbytes)
    assert max(sizes) < 1.6 * min(sizes)
