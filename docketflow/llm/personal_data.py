"""PII detection and redaction by bootstrapping, based on Agichtein and Gravano's Snowball.

Email addresses, IP addresses, card numbers and phone numbers are detected by format, and
credentials by assignment to a name such as ``password``. These are the seeds, along with any known
identifiers supplied by the caller. The context words around each identifier form its patterns,
giving a corpus-wide bipartite graph of patterns and instances. A pattern is trusted if nearly all
of its distinct instances are PII and it does not mostly occur around ordinary words. Its confidence
then propagates to its other instances, which may in turn make more patterns trusted.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    greatest,
    inline,
    lit,
    product,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType

from docketflow.functions.columns import apply_arrow_udf, coalesce_zero
from docketflow.llm.contexts import count_occurrences
from docketflow.llm.mentions import (
    MENTIONS_TYPE,
    SEED_RULES,
    CandidateConfig,
    KnownIdentifierMatcher,
    find_mentions,
)
from docketflow.llm.phrases import Sieve, phrase_hash
from docketflow.llm.texts import attach, document_key, apply_text_udf, encode_utf8
from docketflow.operators.joins import join_lookup
from docketflow.session import checkpoint

SEED_KINDS = tuple(SEED_RULES)
DISCOVERED_KIND = "identifier"

_OUTLINE_SCHEMA = "before int, words int, after int"


@dataclass(frozen=True)
class BootstrapConfig:
    """Seeds and thresholds for PII bootstrapping.

    A trusted pattern needs ``min_support`` distinct PII instances, so duplicate texts add no
    support, and a confidence of at least ``min_confidence`` across its instances. PII must also
    account for ``min_share`` of its occurrences in the corpus, which excludes generic patterns such
    as ``the {}``. Each iteration expands one hop from the seeds; keep ``iterations`` low to limit
    semantic drift.

    ``candidates`` controls what patterns can discover. A candidate is flagged where it matches a
    trusted pattern, and corpus-wide only once ``min_cues`` distinct context words support it.

    ``known`` optionally supplies any number of extra seeds, such as customer numbers or names, in
    an ``identifier`` column. Regardless of format, they are flagged at every exact match that does
    not split a word. Nulls and values with no letter or digit never match.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    min_share: float = 0.2
    min_cues: int = 2
    candidates: CandidateConfig = CandidateConfig()
    known: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("bootstrapping needs at least one iteration")

    def mentions(self, docs: DataFrame) -> DataFrame:
        """Extract all mentions from the texts, each with its document ``key``."""
        if self.known is None:
            return checkpoint(self._read(docs, None))
        identifiers = (
            self.known.select(col("identifier").cast("string")).dropna().distinct()
        )
        outline = apply_arrow_udf(
            KnownIdentifierMatcher.outline,
            "identifier",
            DataType.fromDDL(_OUTLINE_SCHEMA),
        )
        hashes = {"instance": xxhash64("identifier"), "hash": phrase_hash("identifier")}
        known_df = checkpoint(identifiers.withColumns({"outline": outline, **hashes}))
        outlines = known_df.select("outline.*").filter("words > 0").distinct().collect()
        matcher = (
            KnownIdentifierMatcher(Sieve.of(known_df), list(map(tuple, outlines)))
            if outlines
            else None
        )

        known_priors = known_df.select("instance", lit(1.0).alias("listed"))
        mentions = join_lookup(self._read(docs, matcher), known_priors, ["instance"])
        confirmed_df = mentions.filter("listed IS NOT NULL OR NOT only_if_known")
        seeded_df = confirmed_df.withColumn("prior", coalesce("listed", "prior"))
        return checkpoint(seeded_df.drop("listed"))

    def learn(
        self, docs: DataFrame, mentions: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Score the pattern-instance graph and return the trusted patterns and PII instances.

        Both have a ``confidence`` column. Instances also have an ``everywhere`` flag, which is true
        if they count as PII in any context.
        """
        # An instance that is a seed anywhere is treated as PII throughout the corpus.
        priors = (
            mentions.groupBy("instance").agg(F.max("prior").alias("score")).dropna()
        )
        contexts = mentions.select("instance", inline("contexts"))
        edge_counts = contexts.groupBy("instance", "pattern", "cue").agg(
            count("*").alias("mentions")
        )
        all_edges = checkpoint(edge_counts)
        frequent_patterns = (
            all_edges.groupBy("pattern")
            .count()
            .filter(col("count") >= self.min_support)
        )
        occurrences = count_occurrences(docs, frequent_patterns.select("pattern"))
        edges = join_lookup(
            join_lookup(all_edges, occurrences, ["pattern"], "inner"),
            priors,
            ["instance"],
        )

        scored_edges = checkpoint(edges)
        labeled_edges = scored_edges.dropna(subset="score")
        unlabeled_edges = scored_edges.filter("score IS NULL").drop("score")
        for _ in range(self.iterations):
            patterns = self._trusted_patterns(scored_edges)
            discovered_df = checkpoint(self._vouched_for(unlabeled_edges, patterns))
            if discovered_df.isEmpty():
                break
            scored_edges = labeled_edges.unionByName(
                join_lookup(
                    unlabeled_edges, discovered_df.drop("everywhere"), ["instance"]
                )
            )
        seeds = priors.filter("score > 0").withColumn("everywhere", lit(True))
        return patterns, seeds.unionByName(discovered_df).withColumnRenamed(
            "score", "confidence"
        )

    def _read(self, docs: DataFrame, known: KnownIdentifierMatcher | None) -> DataFrame:
        extract_mentions = partial(
            find_mentions, candidates=self.candidates, known=known
        )
        mention_cols = inline(apply_text_udf(extract_mentions, MENTIONS_TYPE))
        return docs.select("doc_id", "text").select(document_key(), mention_cols)

    def _trusted_patterns(self, edges: DataFrame) -> DataFrame:
        # Smooth with one negative pseudo-count to penalize rare patterns. Round so that the result
        # does not depend on summation order.
        confidence = F.round(F.sum(coalesce_zero("score")) / (count("*") + 1), 9)
        # Occurrences are counted around single words, so they may miss multi-word mentions.
        occurrences = greatest(F.max("occurrences"), F.sum("mentions"))
        share = F.round(
            F.sum(coalesce_zero("score") * col("mentions")) / occurrences, 9
        )
        patterns = edges.groupBy("pattern").agg(
            confidence.alias("confidence"),
            count_if(col("score") > 0).alias("support"),
            share.alias("share"),
        )
        return patterns.filter(
            (col("confidence") >= self.min_confidence)
            & (col("support") >= self.min_support)
            & (col("share") >= self.min_share)
        )

    def _vouched_for(self, edges: DataFrame, patterns: DataFrame) -> DataFrame:
        """Score instances by noisy-OR, counting each cue once at its highest pattern confidence."""
        trusted_edges = join_lookup(edges, patterns, ["pattern"], "inner")
        cues = trusted_edges.groupBy("instance", "cue").agg(
            F.max("confidence").alias("confidence")
        )
        return cues.groupBy("instance").agg(
            (1 - product(1 - col("confidence"))).alias("score"),
            (count("*") >= self.min_cues).alias("everywhere"),
        )


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``personal_spans`` for each input row, without shuffling any text.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``confidence``. Spans of kind ``email``, ``ip``, ``card`` and ``phone`` may overlap. Everything
    else is an ``identifier``: credentials, phone numbers without a country code, card and phone
    numbers that run into another number, known identifiers and those discovered by patterns.
    Spans are sorted by start offset, then by kind in the order listed here.

    Null and empty texts have no spans. Long texts are scanned in full, in linear time. Duplicate
    rows get the same spans and add no pattern support. Ids do not affect detection, so they may be
    null or non-unique. Other columns are ignored.
    """
    joined_df = docs.select(document_key()).join(
        _find_pii_spans(docs, bootstrap), "key", "left"
    )
    spans = coalesce("personal_spans", array()).alias("personal_spans")
    return joined_df.select("key.doc_id", spans)


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and tagged with the kind of the first. Adds or overwrites the
    ``personal_spans`` column, whose offsets refer to the original text. Texts without spans,
    including nulls, are unchanged. All rows and other columns are preserved.
    """
    annotated_doc = struct(encode_utf8("text").alias("text"), "personal_spans")
    redacted = apply_arrow_udf(
        _redact, when(size("personal_spans") > 0, annotated_doc), StringType()
    )
    return attach(docs, _find_pii_spans(docs, bootstrap)).withColumn(
        "text", coalesce(redacted, "text")
    )


def learn_trusted_patterns(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each trusted ``pattern`` with ``confidence``, ``support`` and ``share`` for review."""
    patterns, _ = bootstrap.learn(docs, bootstrap.mentions(docs))
    return patterns


def _find_pii_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    mentions = bootstrap.mentions(docs)
    patterns, instances = bootstrap.learn(docs, mentions)
    candidates = mentions.filter("kind IS NULL").withColumn(
        "kind", lit(DISCOVERED_KIND)
    )
    pii_mentions = join_lookup(candidates, instances, ["instance"], "inner")
    context_pattern = explode_outer(when(~col("everywhere"), col("contexts.pattern")))
    trusted_patterns = patterns.select("pattern", lit(True).alias("trusted"))
    contexts = join_lookup(
        pii_mentions.withColumn("pattern", context_pattern),
        trusted_patterns,
        ["pattern"],
    )
    seeds = mentions.filter("kind IS NOT NULL").withColumn("confidence", col("prior"))
    discovered_df = contexts.filter("everywhere OR trusted").select(*seeds.columns)

    precedence = array_position(lit([*SEED_KINDS, DISCOVERED_KIND]), col("kind"))
    span = struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = sort_array(collect_set(struct("start", precedence, span)))["span"]
    return (
        seeds.unionByName(discovered_df)
        .groupBy("key")
        .agg(sorted_spans.alias("personal_spans"))
    )


def _redact(marked: dict) -> str:
    text = marked["text"].decode(errors="replace")
    parts, offset = [], 0
    for span in marked["personal_spans"]:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
