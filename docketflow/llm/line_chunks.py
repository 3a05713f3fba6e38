"""Corpus-wide deduplication of multi-line passages using content-defined chunking.

A rolling hash is computed over the hashes of a text's non-blank lines, and a chunk ends at each
local minimum. Boundaries therefore depend only on a few neighbouring lines, so the interior of a
shared passage splits into the same chunks regardless of its offset or the preceding text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    col,
    collect_set,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from docketflow.llm.texts import attach, bind, document_key, has_word, split_lines
from docketflow.operators.joins import join_lookup
from docketflow.session import checkpoint


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. All sizes are in non-blank lines.

    The rolling hash covers ``window`` lines. Chunks have at least ``min_lines`` lines and about
    ``2 * min_lines - 1`` on average. A span with no boundary, such as a single repeated line, is
    split every ``max_lines``, and an undersized remainder is merged into the last chunk.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self) -> None:
        if not (self.window >= 1 and 2 <= self.min_lines <= self.max_lines):
            raise ValueError("expected window >= 1 and 2 <= min_lines <= max_lines")

    def chunks(self, lines: Column) -> Column:
        """Split lines into chunks with 0-based ``first`` and ``last`` lines and a ``digest``."""
        hashed_lines = transform(
            lines,
            lambda line, index: when(
                has_word(line),
                struct(index.alias("number"), xxhash64(line).alias("hash")),
            ),
        )
        return bind(
            F.filter(hashed_lines, isnotnull),
            lambda non_blank: when(
                F.size(non_blank) >= self.min_lines, self._cut(non_blank)
            ),
        )

    def _cut(self, non_blank: Column) -> Column:
        def build_chunk(start: Column, end: Column) -> Column:
            return struct(
                non_blank[start]["number"].alias("first"),
                non_blank[end - 1]["number"].alias("last"),
                xxhash64(F.slice(non_blank, start + 1, end - start)["hash"]).alias(
                    "digest"
                ),
            )

        def split_oversized(start: Column, end: Column) -> Column:
            return sequence(start, end - self.min_lines, lit(self.max_lines))

        boundaries = bind(self._rolling_hashes(non_blank), self._starts)
        starts = flatten(
            zip_with(
                boundaries,
                _chunk_end_offsets(boundaries, F.size(non_blank)),
                split_oversized,
            )
        )
        return bind(
            starts,
            lambda offsets: zip_with(
                offsets, _chunk_end_offsets(offsets, F.size(non_blank)), build_chunk
            ),
        )

    def _rolling_hashes(self, non_blank: Column) -> Column:
        """Compute the cyclic polynomial hash (buzhash) of the window ending at each line."""

        def update_hash(acc: Column, line_hash: Column) -> Column:
            rotated = shiftleft(acc, 1).bitwiseOR(shiftrightunsigned(acc, 63))
            return rotated.bitwiseXOR(line_hash)

        def hash_window(_: Column, index: Column) -> Column:
            length = least(index + 1, lit(self.window))
            window = F.slice(non_blank, index + 2 - length, length)["hash"]
            return aggregate(window, lit(0).cast("long"), update_hash)

        return transform(non_blank, hash_window)

    def _starts(self, hashes: Column) -> Column:
        """Return offset 0 and each offset after a strict local minimum not near either end."""
        size, radius = F.size(hashes), self.min_lines - 1

        def follows_minimum(start: Column) -> Column:
            neighbours = F.slice(hashes, start - radius, 2 * radius + 1)
            is_minimum = (
                F.size(F.filter(neighbours, lambda other: other <= hashes[start - 1]))
                == 1
            )
            return when(
                start.between(self.min_lines, size - self.min_lines), is_minimum
            )

        return F.filter(
            sequence(lit(0), size - 1), lambda i: (i == 0) | follows_minimum(i)
        )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from ``text`` each multi-line chunk whose exact bytes occur earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by line number. Adds or overwrites
    ``removed_chunks``, which lists each removed chunk's 0-based ``first`` and ``last`` line and the
    ``source_id`` of the document that retains it. All rows and other columns are preserved.

    Null, empty and single-line texts and rows with a null id are unchanged. Duplicate rows are not
    deduplicated against each other and all get the same result. Different texts with the same id
    are ordered by hash. Long texts are chunked in full, without truncation.

    Only digests are counted corpus-wide. Chunk bytes are shuffled only for duplicate digests and
    compared only with the first occurrence, so frequent chunks cause no pairwise join explosion.
    """
    texts = docs.select("doc_id", "text")
    exploded_chunks = inline(chunking.chunks(split_lines("text")))
    chunks = checkpoint(
        texts.filter(isnotnull("doc_id")).select(document_key(), exploded_chunks)
    )
    duplicate_digests = (
        chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = _group_chunks_by_document(
        join_lookup(chunks, duplicate_digests, ["digest"], "left_semi"), "first", "last"
    )

    contents = attach(texts, candidates).select(
        document_key(), inline(_with_chunk_bytes("chunks"))
    )
    location = struct("key", "first")
    first_occurrences = contents.groupBy("bytes").agg(F.min(location).alias("original"))
    duplicates = (
        join_lookup(contents, first_occurrences, ["bytes"], "inner")
        .filter(location != col("original"))
        .withColumn("source_id", col("original.key.doc_id"))
    )
    removals = _group_chunks_by_document(duplicates, "first", "last", "source_id").toDF(
        "key", "removed_chunks"
    )
    return attach(docs, removals).withColumn("text", _remove_chunks("removed_chunks"))


def _chunk_end_offsets(starts: Column, size: Column) -> Column:
    return array_append(F.slice(starts, 2, size), size)


def _group_chunks_by_document(chunks: DataFrame, *fields: str) -> DataFrame:
    return chunks.groupBy("key").agg(
        sort_array(collect_set(struct(*fields))).alias("chunks")
    )


def _with_chunk_bytes(chunks_col: str) -> Column:
    def add_bytes(lines: Column, chunk: Column) -> Column:
        chunk_lines = F.slice(
            lines, chunk["first"] + 1, chunk["last"] - chunk["first"] + 1
        )
        return chunk.withField("bytes", array_join(chunk_lines, "\n").cast("binary"))

    return bind(
        split_lines("text"),
        lambda lines: transform(chunks_col, lambda c: add_bytes(lines, c)),
    )


def _remove_chunks(chunks_col: str) -> Column:
    removed_indices = flatten(
        transform(chunks_col, lambda c: sequence(c["first"], c["last"]))
    )

    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), F.size(lines) - 1), removed_indices)
        return array_join(transform(indices, lambda index: lines[index]), "\n")

    return when(
        F.size(chunks_col) > 0, bind(split_lines("text"), join_remaining_lines)
    ).otherwise(col("text"))
