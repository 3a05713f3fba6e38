"""Exact passage deduplication across documents, using fixed-block anchors (seed and extend).

A duplicate span of ``min_words`` words contains a full source block if blocks are half that long:

1. Every text is split into non-overlapping blocks, which form the index.
2. Every block-sized sliding window probes the index, producing a hit for each matching block.
3. Each hit fetches the words around the block, its *reference*, and is extended word by word in
   both directions while the texts match. Spans of at least ``min_words`` are removed.

A block that occurs more than a few times is a *hot block* (``crowded`` in messages): pairing all its
hits with all its references would be quadratic. Instead, fingerprints of the words around a hit
select the earliest reference that can produce a duplicate span, and the hit is extended as usual.
Hashes only generate candidates; every match is verified by comparing the words.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress, count, groupby
from operator import ne
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from docketflow.llm.texts import encode_utf8, word_spans
from docketflow.llm.word_shards import (
    MESSAGE_SCHEMA,
    Post,
    Shard,
    isin_keys,
    unpack_messages,
)

# A block with more occurrences than this, at any alignment, is a hot block.
_FEW = 3
_SHARDS_PER_BUCKET = 4
_PAGES_PER_CHAPTER = 64

_LOCATION_COLUMNS = ["doc_id", "offset"]
_SOURCE_COLUMN_ALIASES = {"doc_id": "source_id", "offset": "source_offset"}
_FINGERPRINT_COLUMNS = ["key", "check"]

_CANDIDATE_MATCH_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "offset", "source_offset", "length"], pa.int64())
)
_REQUEST_SCHEMA = pa.schema(
    dict.fromkeys(
        ["shard", "source_id", "chapter", "first_page", "last_page"], pa.int64()
    )
    | {"hits": pa.list_(_CANDIDATE_MATCH_TYPE)}
)
_PAGE_TYPE = pa.struct({"page": pa.int64(), "words": pa.binary()})
_CHAPTER_SCHEMA = pa.schema(
    dict.fromkeys(["source_id", "version", "chapter"], pa.int64())
    | {"pages": pa.list_(_PAGE_TYPE)}
)
_EXCERPT_COLUMNS = ["source_id", "version", "hits", "pages"]
_DUPLICATE_SPAN_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "source_id", "source_start"], pa.int64())
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_DUPLICATE_SPAN_TYPE),
    }
)

_LookupResults = dict[str, pd.DataFrame]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shard_bytes: int = 4 << 20,
    max_direct_buckets: int = 4096,
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed`` and the duplicate spans in ``repeats``. Each span has word offsets ``start`` and
    ``end`` (exclusive), plus the ``source_id`` and ``source_start`` of its match. Spans are maximal:
    they cannot be extended against their source. They may overlap, but are never nested. Matching
    uses the original text, not the deduplicated text, and retained words keep their trailing
    whitespace.

    Null text is treated as empty, and very long texts are searched in full. Duplicates within a
    document, or between rows that share an id, are retained. A row with a null id is neither
    deduplicated nor used as a source. Other columns are ignored. A task needs memory of about forty
    times ``shard_bytes``, or the longest text. Above ``max_direct_buckets``, hashes are shuffled in
    batches. Neither setting affects what is removed. All steps reuse one shuffle of the texts.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = total_bytes // shard_bytes + 1
    bucket_count = shard_count // _SHARDS_PER_BUCKET + 1
    router = Post.between(shard_count, bucket_count, max_direct_buckets)
    matcher = _ShardMatcher(min_words, bucket_count, router)
    shard = pmod(xxhash64("doc_id", "text"), lit(shard_count)).alias("shard")
    texts = docs.select(
        shard, col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    shards = texts.groupBy("shard")

    def apply_per_shard(
        messages: DataFrame, func: Callable[..., pa.Table], schema: pa.Schema
    ) -> DataFrame:
        cogrouped = shards.cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard_docs, rows: func(shard_docs, rows), from_arrow_schema(schema)
        )

    def apply_per_bucket(
        messages: DataFrame, func: Callable[[pa.Table], _LookupResults]
    ) -> DataFrame:
        buckets = router.deliver(messages, "bucket").groupBy("bucket")
        responses = buckets.applyInArrow(
            lambda bucket: router.pack("shard", **func(bucket)), messages.schema
        )
        return router.deliver(responses, "shard")

    probes = shards.applyInArrow(
        lambda shard_docs: matcher.probe(shard_docs), from_arrow_schema(MESSAGE_SCHEMA)
    )
    hits = apply_per_bucket(probes, _lookup_blocks)
    first_occurrences = apply_per_bucket(
        apply_per_shard(hits, matcher.describe_crowded, MESSAGE_SCHEMA),
        _find_first_occurrences,
    )
    requests = apply_per_shard(
        hits.union(first_occurrences), matcher.request, _REQUEST_SCHEMA
    )
    # Use a regular join so Spark can split skewed partitions when many shards request one chapter.
    excerpts = requests.join(
        apply_per_shard(hits, matcher.quote, _CHAPTER_SCHEMA), ["source_id", "chapter"]
    )
    requested_pages = expr(
        "filter(pages, each -> each.page BETWEEN first_page AND last_page)"
    )
    result = apply_per_shard(
        excerpts.withColumn("pages", requested_pages),
        matcher.extend_and_cut,
        _RESULT_SCHEMA,
    )
    return result.withColumn("text", col("text").cast("string"))


class _CandidateMatch(NamedTuple):
    """An unverified hash match between ``length`` words at ``offset`` and at ``source_offset``."""

    offset: int
    source_id: int
    source_offset: int
    length: int


class _DuplicateSpan(NamedTuple):
    start: int
    end: int
    source_id: int
    source_start: int


class _SourcePages:
    """The fetched pages of a source document, with consecutive pages merged into segments."""

    def __init__(self, pages: dict[int, bytes], page_words: int) -> None:
        self._starts: list[int] = []
        self._stretches: list[list[bytes]] = []
        for page, text in sorted(pages.items()):
            if page - 1 not in pages:
                self._starts.append(page * page_words)
                self._stretches.append([])
            self._stretches[-1] += text.split()

    def extend(self, words: list[bytes], hit: _CandidateMatch) -> _DuplicateSpan:
        """Return the longest span of ``words`` that contains the hit's first word and matches the source."""
        segment_index = bisect_right(self._starts, hit.source_offset) - 1
        n_backward = n_forward = 0
        if segment_index >= 0:
            segment = self._stretches[segment_index]
            position = hit.source_offset - self._starts[segment_index]
            n_forward = _common_prefix_length(
                words,
                range(hit.offset, len(words)),
                segment,
                range(position, len(segment)),
            )
            if n_forward:
                n_backward = _common_prefix_length(
                    words, range(hit.offset)[::-1], segment, range(position)[::-1]
                )
        start = hit.offset - n_backward
        end = hit.offset + n_forward
        return _DuplicateSpan(start, end, hit.source_id, hit.source_offset - n_backward)


@dataclass(frozen=True)
class _ShardMatcher:
    """The matching steps that run on the documents of one shard."""

    min_words: int
    buckets: int
    post: Post

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def page_words(self) -> int:
        """Words per fetched source page, sized so that two pages cover a block and its context."""
        return 3 * self.block_words

    def probe(self, docs: pa.Table) -> pa.Table:
        """Emit block and window keys, capped per key at the count needed to detect hot blocks."""
        shard = Shard(docs, self.buckets)
        keys = shard.keys(self.block_words)
        blocks = self._blocks(shard, keys).groupby("key").head(_FEW)
        probe_keys = np.sort(keys[shard.starts(self.block_words)])
        shifted_keys = probe_keys[_FEW + 1 :]
        probe_keys = np.append(
            probe_keys[: _FEW + 1],
            shifted_keys[shifted_keys != probe_keys[: len(shifted_keys)]],
        )
        probes = pd.DataFrame({"shard": shard.number, "key": probe_keys}, copy=False)
        return self.post.pack("bucket", block=blocks, probe=probes)

    def describe_crowded(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit fingerprints of the ``min_words`` windows that contain a hot block.

        The first two occurrences of a fingerprint suffice to find the earliest and detect duplication.
        """
        shard = Shard(docs, self.buckets)
        windows = self._around_crowded(shard, shard.keys(self.block_words), messages)
        earliest_windows = (
            windows.sort_values(_LOCATION_COLUMNS).groupby(_FINGERPRINT_COLUMNS).head(2)
        )
        return self.post.pack("bucket", stretch=earliest_windows)

    def request(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Return the shard's hits on earlier documents and the page ranges needed to extend them."""
        shard = Shard(docs, self.buckets)
        keys = shard.keys(self.block_words)
        positions = shard.starts(self.block_words)

        def find_hits(references: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
            sources = references.drop(columns="shard").rename(
                columns=_SOURCE_COLUMN_ALIASES
            )
            # The hash columns are the implicit join keys, as they are the only shared columns.
            hits = windows.reset_index(names="place").merge(sources).set_index("place")
            return hits[hits["source_id"] < hits["doc_id"]][
                [*_LOCATION_COLUMNS, *_SOURCE_COLUMN_ALIASES.values()]
            ]

        rare_blocks = unpack_messages(messages, "reference", *_LOCATION_COLUMNS)
        block_hits = find_hits(
            rare_blocks,
            shard.windows(
                keys, positions[isin_keys(keys, rare_blocks["key"])[positions]]
            ),
        )
        first_occurrences = unpack_messages(
            messages, "earliest", "check", *_LOCATION_COLUMNS
        )
        window_hits = self._covering(
            find_hits(first_occurrences, self._around_crowded(shard, keys, messages))
        )
        hit_frames = [
            block_hits.assign(length=self.block_words),
            window_hits.assign(length=self.min_words),
        ]
        return _to_arrow_table(
            list(self._requests(shard.number, pd.concat(hit_frames).sort_index())),
            _REQUEST_SCHEMA,
        )

    def quote(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Return the pages around this shard's matched blocks. Hot block locations are recomputed."""
        shard = Shard(docs, self.buckets)
        blocks = self._blocks(shard, shard.keys(self.block_words))
        matched_keys = pd.concat(
            unpack_messages(messages, kind)["key"] for kind in ("reference", "crowded")
        )
        pages_by_doc = defaultdict(set)
        for doc_id, offset in (
            blocks.loc[blocks["key"].isin(matched_keys), _LOCATION_COLUMNS]
            .to_numpy()
            .tolist()
        ):
            context_bounds = (
                max(offset - self.block_words, 0),
                offset + 2 * self.block_words - 1,
            )
            pages_by_doc[doc_id].update(
                bound // self.page_words for bound in context_bounds
            )

        chapters, page_size = [], self.page_words
        for source_id, text in _rows(docs, "doc_id", "text"):
            if source_id in pages_by_doc:
                # The version is a content hash that distinguishes texts with the same id.
                words, version = text.split(), xxhash.xxh3_64_intdigest(text) >> 1
                for chapter, page_numbers in groupby(
                    sorted(pages_by_doc[source_id]), _page_to_chapter
                ):
                    pages = [
                        (n, b" ".join(words[n * page_size : (n + 1) * page_size]))
                        for n in page_numbers
                    ]
                    chapters.append((source_id, version, chapter, pages))
        return _to_arrow_table(chapters, _CHAPTER_SCHEMA)

    def extend_and_cut(self, docs: pa.Table, excerpts: pa.Table) -> pa.Table:
        """Extend each document's hits into duplicate spans and remove them from its text."""
        hits = defaultdict(set)
        pages = defaultdict(dict)
        sources = defaultdict(list)
        for source_id, version, excerpt_hits, excerpt_pages in _rows(
            excerpts, *_EXCERPT_COLUMNS
        ):
            pages[source_id, version].update(page.values() for page in excerpt_pages)
            for hit in excerpt_hits:
                hits[hit.pop("doc_id")].add(_CandidateMatch(source_id=source_id, **hit))
        for (source_id, _), source_pages in sorted(pages.items()):
            sources[source_id].append(_SourcePages(source_pages, self.page_words))

        rows = []
        for doc_id, text in _rows(docs, "doc_id", "text"):
            words = text.split()
            spans = _drop_nested_spans(
                list(self._extend(words, sorted(hits[doc_id]), sources))
            )
            deduplicated_text, n_removed = _cut(text, spans) if spans else (text, 0)
            rows.append((doc_id, deduplicated_text, len(words), n_removed, spans))
        return _to_arrow_table(rows, _RESULT_SCHEMA)

    def _extend(
        self,
        words: list[bytes],
        hits: list[_CandidateMatch],
        sources: dict[int, list[_SourcePages]],
    ) -> Iterator[_DuplicateSpan]:
        """Extend hits and yield spans of at least ``min_words``, skipping hits that add no coverage."""
        covered_end, compared_ends = 0, defaultdict(int)
        for hit in hits:
            if hit.length == self.min_words and hit.offset + hit.length <= covered_end:
                continue
            for source in sources[hit.source_id]:
                alignment = source, hit.source_offset - hit.offset
                if hit.offset >= compared_ends[alignment]:
                    span = source.extend(words, hit)
                    compared_ends[alignment] = span.end
                    if span.end - span.start >= self.min_words:
                        covered_end = max(covered_end, span.end)
                        yield span

    def _requests(self, shard: int, hits: pd.DataFrame) -> Iterator[tuple]:
        """Build one ``_REQUEST_SCHEMA`` row per source and chapter from hits sorted by position.

        Every part of a duplicate span is near a hit, so no span extends beyond its *region*: the words
        that an unbroken chain of hits can cover. Only source pages aligned with that region are needed.
        """
        positions = hits.index.to_numpy()
        is_region_start = (
            np.diff(positions, prepend=-np.inf) > self.min_words + self.block_words
        )
        regions = pd.Series(positions).groupby(is_region_start.cumsum())
        source_shifts = hits["source_offset"].to_numpy() - positions
        first_pages = (
            regions.transform("min") + source_shifts - self.block_words
        ).clip(0) // self.page_words
        last_pages = (
            regions.transform("max") + source_shifts + self.min_words - 1
        ) // self.page_words

        page_ranges = {}
        hits_by_chapter = defaultdict(list)
        for source_id, first, last in set(
            zip(hits["source_id"], first_pages, last_pages)
        ):
            for chapter in range(_page_to_chapter(first), _page_to_chapter(last) + 1):
                current_range = page_ranges.get((source_id, chapter), (first, last))
                page_ranges[source_id, chapter] = min(current_range[0], first), max(
                    current_range[1], last
                )
        chapters = _page_to_chapter(hits["source_offset"] // self.page_words)
        for *key, hit in zip(
            hits["source_id"],
            chapters,
            hits[_CANDIDATE_MATCH_TYPE.names].to_numpy().tolist(),
        ):
            hits_by_chapter[tuple(key)].append(tuple(hit))
        return (
            (shard, *key, *page_range, hits_by_chapter[key])
            for key, page_range in page_ranges.items()
        )

    def _blocks(self, shard: Shard, keys: np.ndarray) -> pd.DataFrame:
        return shard.windows(
            keys, shard.starts(self.block_words, step=self.block_words)
        )

    def _around_crowded(
        self, shard: Shard, keys: np.ndarray, messages: pa.Table
    ) -> pd.DataFrame:
        """Return each ``min_words`` window that contains a hot block, with its fingerprint."""
        cumulative_hits = np.append(
            0, isin_keys(keys, unpack_messages(messages, "crowded")["key"]).cumsum()
        )
        positions = shard.starts(self.min_words)
        keys_per_window = self.min_words - self.block_words + 1
        has_hot_block = (
            cumulative_hits[:-keys_per_window] < cumulative_hits[keys_per_window:]
        )
        return shard.fingerprinted(self.min_words, positions[has_hot_block[positions]])

    def _covering(self, windows: pd.DataFrame) -> pd.DataFrame:
        """Reduce each run of consecutive windows to a subset that covers the same words."""
        positions = windows.index
        is_interior = (positions - 1).isin(positions) & (positions + 1).isin(positions)
        return windows[~is_interior | (windows["offset"] % self.min_words == 0)]


def _lookup_blocks(bucket: pa.Table) -> _LookupResults:
    """Return, per shard, references for the rare blocks it hit and keys for the hot blocks it hit."""
    blocks = unpack_messages(bucket, "block", *_LOCATION_COLUMNS)
    probes = unpack_messages(bucket, "probe")
    hits = probes[probes["key"].isin(blocks["key"])]
    occurrences = hits.groupby("key")["key"].transform("size")
    # Every block matches its own window once, so the shard that owns it is also notified.
    rare_hits = hits[occurrences.between(2, _FEW)]
    hot_hits = hits[occurrences > _FEW]
    references = rare_hits.drop_duplicates().merge(
        blocks.drop(columns="shard"), on="key"
    )
    return {"reference": references, "crowded": hot_hits.drop_duplicates()}


def _find_first_occurrences(bucket: pa.Table) -> _LookupResults:
    """Return, per shard, the first occurrence in the corpus of each of its duplicated windows."""
    windows = unpack_messages(bucket, "stretch", "check", *_LOCATION_COLUMNS)
    duplicates = windows[windows.duplicated(_FINGERPRINT_COLUMNS, keep=False)]
    first_occurrences = (
        duplicates.sort_values(_LOCATION_COLUMNS)
        .drop_duplicates(_FINGERPRINT_COLUMNS)
        .drop(columns="shard")
    )
    shard_fingerprints = duplicates[["shard", *_FINGERPRINT_COLUMNS]].drop_duplicates()
    return {
        "earliest": shard_fingerprints.merge(first_occurrences, on=_FINGERPRINT_COLUMNS)
    }


def _page_to_chapter(page: int) -> int:
    return page // _PAGES_PER_CHAPTER


def _common_prefix_length(
    words: list[bytes],
    positions: range,
    other_words: list[bytes],
    other_positions: range,
) -> int:
    """Count the leading matches between ``words`` and ``other_words`` at the given positions."""
    mismatches = map(
        ne,
        map(words.__getitem__, positions),
        map(other_words.__getitem__, other_positions),
    )
    return next(
        compress(count(), mismatches), min(len(positions), len(other_positions))
    )


def _drop_nested_spans(repeats: list[_DuplicateSpan]) -> list[_DuplicateSpan]:
    """Sort spans and drop those contained in another, breaking ties by earliest source."""
    outer_spans = []
    for span in sorted(repeats, key=lambda s: (s.start, -s.end, s)):
        if not outer_spans or span.end > outer_spans[-1].end:
            outer_spans.append(span)
    return outer_spans


def _cut(text: bytes, repeats: list[_DuplicateSpan]) -> tuple[bytes, int]:
    """Return the text without its duplicate spans, and the number of words removed."""
    starts, _ = word_spans(text)
    keep_mask = np.ones(len(starts), bool)
    for start, end, *_ in repeats:
        keep_mask[start:end] = False
    bounds = np.concatenate([[0], starts[1:], [len(text)]])
    retained_ranges = bounds[np.diff(keep_mask, prepend=False, append=False)].reshape(
        -1, 2
    )
    return b"".join(
        text[start:end] for start, end in retained_ranges
    ), np.count_nonzero(~keep_mask)


def _rows(table: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in names))


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
