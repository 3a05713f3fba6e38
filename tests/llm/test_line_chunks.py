import random

import pytest
from xxhash import xxh64_intdigest

from docketflow.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    read_sample_texts,
    random_sentences,
    words,
)


def reference_chunks(lines, chunking):
    """Return the first and last line index of each chunk, computed sequentially."""
    line_indices = [index for index, line in enumerate(lines) if words(line)]
    hashes = [xxh64_intdigest(lines[index].encode(), 42) for index in line_indices]
    rolling = []
    for end in range(len(hashes)):
        value = 0
        for line_hash in hashes[max(0, end + 1 - chunking.window) : end + 1]:
            value = (value << 1 | value >> 63) % 2**64 ^ line_hash
        rolling.append(value - 2**64 * (value >> 63))

    min_lines, starts = chunking.min_lines, [0]
    for start in range(min_lines, len(line_indices) - min_lines + 1):
        neighbours = (
            rolling[start - min_lines : start - 1]
            + rolling[start : start + min_lines - 1]
        )
        if rolling[start - 1] < min(neighbours):
            starts.append(start)
    ends = [*starts[1:], len(line_indices)]
    starts = [
        s
        for a, b in zip(starts, ends)
        for s in range(a, b - min_lines + 1, chunking.max_lines)
    ]
    return [
        (line_indices[a], line_indices[b - 1])
        for a, b in zip(starts, [*starts[1:], len(line_indices)])
    ]


def reference_deduplicate(rows, chunking):
    seen, result = {}, {}
    for doc_id, text in sorted(rows):
        lines, removed_chunks, removed_lines = (text or "").split("\n"), [], set()
        for first, last in reference_chunks(lines, chunking):
            content = tuple(lines[first : last + 1])
            if content in seen:
                removed_chunks.append((first, last, seen[content]))
                removed_lines.update(range(first, last + 1))
            seen.setdefault(content, doc_id)
        deduplicated = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_lines
        )
        result[doc_id] = (deduplicated if removed_chunks else text, removed_chunks)
    return result


def run(spark, rows, chunking=ChunkingConfig()):
    result = remove_repeated_chunks(frame(spark, rows), chunking).collect()
    return {
        row.doc_id: (row.text, list(map(tuple, row.removed_chunks))) for row in result
    }


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, min_lines=3, max_lines=4)]
)
def test_matches_sequential_reference(spark, samples, as_if_huge, chunking):
    rng = random.Random(1)
    line_pool = random_sentences(rng, 3) + ["", " "]
    random_texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(80)
    ]
    long_texts = ["again\n" * 20_000, "\n".join(map(str, range(30_000)))]
    rows = read_sample_texts(samples / "sf0.001")
    rows += enumerate(EDGE_CASE_TEXTS * 2 + random_texts + long_texts * 2, 1000)
    assert run(spark, rows, chunking) == reference_deduplicate(rows, chunking)


def test_removes_duplicate_passage_at_any_offset_and_keeps_single_lines(spark):
    rng = random.Random(2)
    passage = random_sentences(rng, 40)
    footer = random_sentences(rng, 1)
    unique_lines = {offset: random_sentences(rng, offset + 3) for offset in range(12)}
    texts = {
        i: "\n".join(lines[:i] + passage + lines[i:] + footer)
        for i, lines in unique_lines.items()
    }
    result = run(spark, texts.items())
    assert result.pop(0) == (texts[0], [])
    for offset, (text, _) in result.items():
        remaining_lines = set(text.split("\n"))
        assert remaining_lines >= {*unique_lines[offset], *footer}
        assert not remaining_lines & set(passage[8:-8])


def test_hash_collision_is_not_treated_as_duplicate(spark):
    # Blank lines are excluded from the digest but included in the byte comparison.
    rows = [(1, "first\nsecond"), (2, "first\n \nsecond"), (3, "first\nsecond")]
    assert run(spark, rows) == {
        1: (rows[0][1], []),
        2: (rows[1][1], []),
        3: ("", [(0, 1, 1)]),
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = "first\nsecond"
    docs = frame(
        spark, [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "other")]
    )
    extra_columns = ["7 AS key", "7 AS chunks", "7 AS _route", "7 AS `a.b`"]
    result = remove_repeated_chunks(
        docs.selectExpr("*", *extra_columns, "7 AS removed_chunks")
    )
    assert [row[:6] for row in result.orderBy("doc_id", "text").collect()] == [
        (*row, 7, 7, 7, 7)
        for row in [(None, text), (1, text), (1, text), (2, ""), (2, ""), (2, "other")]
    ]
    assert remove_repeated_chunks(docs.limit(0)).collect() == []


def test_config_rejects_min_lines_below_two():
    with pytest.raises(ValueError, match="min_lines"):
        ChunkingConfig(min_lines=1)
