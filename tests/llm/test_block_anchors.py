import random
from itertools import pairwise

import duckdb
import pyarrow as pa
import pytest

from docketflow.llm import block_anchors, word_shards
from docketflow.llm.block_anchors import remove_repeated_passages
from docketflow.llm.queries import DEDUPLICATED_PASSAGES_SQL, deduplicated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    frame,
    random_words,
    words,
)


def reference_deduplicate_words(rows, length):
    """Return each document's words after removing every n-gram found in an earlier document."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        doc_words = words(text)
        ngrams = [
            tuple(doc_words[i : i + length]) for i in range(len(doc_words) - length + 1)
        ]
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(length)
        }
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
        seen.update(ngrams)
    return deduplicated


def assert_matches_reference(spark, rows, length, shard_bytes, **options):
    result = remove_repeated_passages(
        frame(spark, rows), length, shard_bytes, **options
    ).collect()
    assert {
        row.doc_id: words(row.text) for row in result
    } == reference_deduplicate_words(rows, length)
    original = {doc_id: words(text) for doc_id, text in rows}
    for row in result:
        assert (
            row.n_words
            == len(original[row.doc_id])
            == row.n_removed + len(words(row.text))
        )
        for start, end, source_id, source_start in row.repeats:
            assert end - start >= length and source_id < row.doc_id
            assert (
                original[row.doc_id][start:end]
                == original[source_id][source_start:][: end - start]
            )
            padded_doc = [0, *original[row.doc_id], 0]
            padded_source = [1, *original[source_id], 1]
            assert padded_doc[start] != padded_source[source_start]
            assert padded_doc[end + 1] != padded_source[source_start + end - start + 1]
        assert all(
            a.start < b.start and a.end < b.end for a, b in pairwise(row.repeats)
        )
    return {row.doc_id: row for row in result}


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_repetitive_random_texts_match_reference(spark, length):
    rng = random.Random(length)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(80)]
    rows = list(zip(rng.sample(range(-200, 200), 98), texts + EDGE_CASE_TEXTS * 2))
    assert_matches_reference(spark, rows, length, shard_bytes=200)


def test_minimum_passage_length_applies_at_every_offset(spark):
    rng = random.Random(1)
    source_words = random_words(rng, 200)
    rows = [(0, " ".join(source_words))]
    for start in range(30):
        for doc_id, length in ((100 + start, 49), (200 + start, 50)):
            doc_words = [
                f"a{doc_id}",
                *source_words[start : start + length],
                f"z{doc_id}",
            ]
            rows.append((doc_id, "\n".join(doc_words)))
    result = assert_matches_reference(spark, rows, 50, shard_bytes=2000)
    assert {result[100 + start].n_removed for start in range(30)} == {0}
    assert (result[207].text, result[207].repeats) == ("a207\nz207", [(1, 51, 0, 7)])


@pytest.mark.parametrize("earlier_holders", [1, 5])
def test_source_can_be_later_occurrence_of_block(spark, earlier_holders):
    rng = random.Random(2)
    prefix = random_words(rng, 40)
    suffix = random_words(rng, 15)
    rows = [*enumerate([" ".join(prefix)] * earlier_holders)]
    rows += [(doc_id, " ".join(prefix + suffix)) for doc_id in (8, 9)]
    assert assert_matches_reference(spark, rows, 50, shard_bytes=100)[9].repeats == [
        (0, 55, 8, 0)
    ]


def test_matches_spanning_frequent_blocks_are_maximal(spark):
    doc_words = random_words(random.Random(4), 200)
    rows = [
        (0, " ".join(doc_words[:124])),
        *((n, " ".join(doc_words)) for n in range(1, 10)),
    ]
    result = assert_matches_reference(spark, rows, 50, shard_bytes=3000)
    assert [result[n].repeats for n in range(2, 10)] == [[(0, 200, 1, 0)]] * 8


def test_batched_messages_match_reference_on_spliced_passages(spark, monkeypatch):
    monkeypatch.setattr(block_anchors, "_PAGES_PER_CHAPTER", 2)
    rng = random.Random(5)
    texts = [random_words(rng, 150)]
    for _ in range(120):
        passages = (rng.choice(texts)[rng.randrange(40) :] for _ in range(3))
        copied_words = [
            word for passage in passages for word in passage[: rng.randrange(90)]
        ]
        texts.append(random_words(rng, rng.randrange(40)) + copied_words)
    rows = list(zip(rng.sample(range(500), len(texts)), map(" ".join, texts)))
    assert_matches_reference(spark, rows, 9, shard_bytes=2000, max_direct_buckets=1)


def test_hot_block_emits_bounded_entries_per_shard():
    block = " ".join(random_words(random.Random(6), 25)).encode()
    docs = pa.Table.from_pylist(
        [{"shard": 0, "doc_id": n, "text": block} for n in range(20_000)]
    )
    messages = block_anchors._ShardMatcher(
        50, buckets=10, post=word_shards.Post()
    ).probe(docs)
    assert [
        len(word_shards.unpack_messages(messages, kind)) for kind in ("block", "probe")
    ] == [3, 4]


def test_hash_collisions_do_not_remove_words(spark, monkeypatch):
    monkeypatch.setattr(
        word_shards, "_rolling", lambda hashes, length: 0 * hashes[length - 1 :]
    )
    rows = [(doc_id, f"a b {doc_id} c") for doc_id in range(6)]
    assert_matches_reference(spark, rows, 4, shard_bytes=20)


def test_handles_frequent_passage_and_long_texts(spark):
    rng = random.Random(3)
    passage = random_words(rng, 70)
    long_text = random_words(rng, 20_000)
    texts = [
        random_words(rng, n % 40) + passage + random_words(rng, 9) for n in range(300)
    ]
    texts += [long_text, ["new", *long_text[777:]], ["again"] * 500, ["again"] * 60]
    result = assert_matches_reference(
        spark, list(enumerate(map(" ".join, texts))), 50, shard_bytes=20_000
    )
    assert result[301].repeats == [(1, 20_000 - 776, 300, 777)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (None, "c d"),
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, "c d"),
        (4, None),
    ]
    docs = frame(spark, rows).selectExpr("*", "7 AS shard", "7 AS repeats")
    result = remove_repeated_passages(docs, 2).orderBy("doc_id", "text").collect()
    assert [row[:2] for row in result] == [*rows[:4], (2, ""), (3, "c d"), (4, "")]
    assert remove_repeated_passages(docs.limit(0)).collect() == []
    assert remove_repeated_passages(docs.filter("doc_id = 4")).collect() == [
        (4, "", 0, 0, [])
    ]


def test_report_matches_sql_and_scans_documents_once(spark, samples):
    sample_dir = samples / "sf0.001"
    connection = duckdb.connect()
    connection.read_parquet(str(sample_dir / "documents.parquet")).create_view(
        "documents"
    )
    result = deduplicated_passages(spark, str(sample_dir))
    assert sorted(result.collect()) == sorted(
        connection.sql(DEDUPLICATED_PASSAGES_SQL).fetchall()
    )
    assert get_executed_plan(result).count("FileScan") == 1
