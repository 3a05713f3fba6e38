"""Queries that run each operator on a full corpus table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from docketflow.llm.block_anchors import remove_repeated_passages
from docketflow.llm.bpe import Vocabulary, decode_tokens, encode_texts
from docketflow.llm.filter_audit import (
    audit_filter_orders,
    count_failures,
    standard_rules,
)
from docketflow.llm.language_id import LanguageIdentifier
from docketflow.llm.length_buckets import pack_token_ids
from docketflow.llm.line_chunks import remove_repeated_chunks
from docketflow.llm.line_rules import evaluate_quality
from docketflow.llm.manifest import (
    LEAF_FIELDS,
    build_manifest,
    compute_root_from_witness,
    leaf_hash,
)
from docketflow.llm.permutation_index import PermutationIndex
from docketflow.llm.personal_data import SEED_KINDS, find_personal_data
from docketflow.llm.perspectives import render_speaker_perspectives
from docketflow.llm.quality_classifier import QualityClassifier
from docketflow.llm.simhash import group_near_duplicates
from docketflow.llm.tables import is_held_out, read_corpus, read_training_labels
from docketflow.llm.texts import extract_words

MIN_QUALITY_SCORE = 0.3


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and text with low-quality lines removed."""
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "statistics.*",
        "base_failed",
        "kept",
        "loss",
        "line_failures",
        "clean_text",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the multi-line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(read_corpus(spark, data_dir).select("doc_id", "text"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with a loss mask."""
    return render_speaker_perspectives(read_corpus(spark, data_dir, "conversations"))


def length_batches(
    spark: SparkSession, data_dir: str, vocabulary_path: str = ""
) -> DataFrame:
    """Return each document's BPE token ids, padded and masked, in length-bucketed batches."""
    return pack_token_ids(
        read_corpus(spark, data_dir), vocabulary=Vocabulary(vocabulary_path)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its seed spans."""
    spans = col("personal_spans")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_path: str = ""
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    vocabulary = Vocabulary(vocabulary_path)
    encoded = encode_texts(read_corpus(spark, data_dir), vocabulary)
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS run
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    judged AS (
        SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
        FROM windows),
    covered AS (
        SELECT *,
            bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    kept_hash = sha2(array_join(extract_words("text"), " "), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_hash)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    classifier = QualityClassifier.fit(docs, read_training_labels(spark, data_dir))
    predicted = (
        (col("quality.score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    held_out = is_held_out().alias("held_out")
    return classifier.score(docs).select("doc_id", held_out, "quality.score", predicted)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf and witness (inclusion proof) in a Merkle tree of the corpus."""
    return build_manifest(read_corpus(spark, data_dir))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each document's Merkle proof after tampering with a fixed seventh of the documents.

    Tampered documents have ``n_chars`` incremented by one and must not be ``verified``.
    """
    is_tampered = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = col("n_chars").cast("decimal(20)") + when(is_tampered, 1).otherwise(0)
    tampered_leaf = leaf_hash(
        [n_chars if name == "n_chars" else name for name in LEAF_FIELDS]
    )
    passthrough_columns = {"tampered_leaf": when(is_tampered, tampered_leaf)}
    siblings = transform("witness", lambda step: concat(step["left"], step["right"]))
    proofs = build_manifest(read_corpus(spark, data_dir), passthrough_columns).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        compute_root_from_witness(coalesce("carried.tampered_leaf", "leaf")).alias(
            "folded_root"
        ),
    )
    return proofs.withColumn("verified", col("folded_root") == col("root"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out quarter."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", is_held_out(folds=4, fold=2)
    )
    predictions = LanguageIdentifier.fit(docs.filter("NOT held_out")).identify(docs)
    flattened = predictions.select("doc_id", "held_out", "language.*")
    return flattened.withColumnRenamed("lang", "lang_pred")


FILTER_INTERACTIONS_SQL = r"""
    WITH RECURSIVE orders(filter_order) AS (
        SELECT '' UNION ALL
        SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS t(letter)
        WHERE NOT contains(filter_order, letter)),
    split AS (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    judged AS (
        SELECT doc_id, part, concat(
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
            if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
            if(min(doc_id) OVER (PARTITION BY whole) < doc_id, 'E', '')) AS failed
        FROM split),
    traced AS (
        SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
            translate(failed, filter_order[1 : step - 1], '') != failed AS gone
        FROM judged LEFT JOIN labels USING (doc_id), orders, range(1, 6) AS t(step)
        WHERE length(filter_order) = 5),
    counted AS (
        SELECT part, filter_order, step::INT AS step, letter,
            count(*) FILTER (NOT gone AND NOT fails) AS kept,
            count(*) FILTER (NOT gone AND fails) AS removed,
            count(*) FILTER (gone AND fails) AS redundant,
            count(*) FILTER (failed = letter) AS unique_fails,
            count(*) FILTER (NOT gone AND fails AND quality = 1) AS good_lost,
            count(*) FILTER (NOT gone AND fails AND toxic = 1) AS toxic_lost
        FROM traced GROUP BY ALL)
    SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
    FROM counted"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per source for every ordering of four quality rules and exact deduplication."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = standard_rules()
    return audit_filter_orders(count_failures(docs, labels, rules), [*rules, "E"])
