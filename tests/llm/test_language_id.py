"""Language identification tests. The languages generated here are synthetic."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from docketflow.llm import language_id
from docketflow.llm.language_id import LanguageIdentifier, ngram_vector
from docketflow.llm.output_codes import (
    OutputCodeClassifier,
    generate_codewords,
    min_distance,
)
from docketflow.llm.queries import document_languages
from tests.llm.corpora import frame, write_corpus

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = (
    ["abcdefghijklmnop"] * 9 + ["абвгдежзиклмнопр"] * 2 + ["日本語中文字言葉話書読"]
)


def generate_text(language, num_words, rng):
    """Generate words from language-specific syllables. Languages may share an alphabet."""
    language_rng = random.Random(language)
    syllables = [
        "".join(language_rng.choices(ALPHABETS[language], k=2)) for _ in range(25)
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    languages = [0] * 2000 + [language for language in range(1, 12) for _ in range(15)]
    rows = [
        (n, generate_text(language, 40, rng), f"l{language}")
        for n, language in enumerate(languages)
    ]
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled, max_documents=240)


def predict_languages(spark, identifier, texts):
    rows = (
        identifier.identify(frame(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [row.language for row in rows]


@pytest.mark.parametrize("classes", [2, 3, 4, 6, 7, 40, 300])
def test_codewords_meet_min_hamming_distance_and_every_bit_splits_classes(classes):
    codewords = generate_codewords(classes)
    distances = [np.count_nonzero(a != b) for a, b in combinations(codewords, 2)]
    assert min_distance(codewords) == min(distances) >= codewords.shape[1] / 4
    assert (codewords.max(axis=0) == 1).all() and (codewords.min(axis=0) == -1).all()


def test_decoding_corrects_bit_errors_and_applies_bit_weights():
    codewords = generate_codewords(5)
    uniform_classifier = OutputCodeClassifier(
        codewords, np.zeros(0), np.full(codewords.shape, 1 / 15)
    )
    for flipped_bits in combinations(range(15), 3):
        margins = codewords[2] * [-3 if bit in flipped_bits else 3 for bit in range(15)]
        assert uniform_classifier.probabilities(margins).argmax() == 2

    rng = np.random.default_rng(1)
    bit_weights, margins = rng.dirichlet(np.ones(15), 5), rng.normal(0, 3, 15)
    expected_losses = [
        sum(
            w * math.log(1 + math.exp(-sign * m))
            for w, sign, m in zip(weights, signs, margins)
        )
        for weights, signs in zip(bit_weights, codewords)
    ]
    assert OutputCodeClassifier(codewords, np.zeros(0), bit_weights).losses(
        margins
    ) == pytest.approx(expected_losses)


def test_ngram_vector_is_invariant_to_chunking_case_and_punctuation(monkeypatch):
    text = generate_text(9, 300, random.Random(2))
    vector = ngram_vector(text)
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", 7)
    chunked_vector = ngram_vector(text.upper().replace(" ", ", 12\n"))
    assert all(map(np.array_equal, vector, chunked_vector))
    assert (vector.values**2).sum() == pytest.approx(1)


def test_learns_rare_languages_despite_class_imbalance(spark, identifier):
    rng = random.Random(3)
    languages = list(range(12)) * 10
    predictions = predict_languages(
        spark, identifier, [generate_text(language, 12, rng) for language in languages]
    )
    assert [pred.lang for pred in predictions] == [
        f"l{language}" for language in languages
    ]
    assert sum(pred.ambiguous for pred in predictions) <= 2


def test_per_language_quota_is_largest_that_fits_sample_size():
    rng = random.Random(6)
    for _ in range(500):
        counts, sample_size = rng.choices(
            range(1, 20), k=rng.randint(1, 6)
        ), rng.randint(6, 60)
        valid_quotas = (
            q
            for q in range(max(counts) + 1)
            if sum(min(q, n) for n in counts) <= sample_size
        )
        assert language_id._max_rows_per_language(counts, sample_size) == max(
            valid_quotas
        )


def test_duplicates_and_rare_languages_do_not_reduce_sample_size(spark):
    rows = [(f"text {n}", "plenty") for n in range(3000)] + [("copied", "hot")] * 5000
    rows += [(f"text {n}", "hot") for n in range(200)] + [
        ("one", "rare"),
        ("two", "rare"),
    ]
    sample = language_id._sample_by_language(
        spark.createDataFrame(rows, "text string, lang string"), 90, 0
    )
    assert dict(sample.groupBy("lang").count().collect()) == {
        "plenty": 44,
        "hot": 44,
        "rare": 2,
    }


def test_long_text_is_not_truncated_and_balanced_mixture_is_ambiguous(
    spark, identifier
):
    rng = random.Random(4)
    long_text = f"{generate_text(1, 5_000, rng)} {generate_text(2, 100_000, rng)}"
    mixed_texts = [
        f"{generate_text(1, n, rng)} {generate_text(2, 200 - n, rng)}"
        for n in range(0, 201, 2)
    ]
    long_pred, *mixed_preds = predict_languages(
        spark, identifier, [long_text, *mixed_texts]
    )
    assert (long_pred.lang, mixed_preds[0].ambiguous, mixed_preds[-1].ambiguous) == (
        "l2",
        False,
        False,
    )
    ambiguous_pairs = [
        {pred.lang, pred.runner_up} for pred in mixed_preds if pred.ambiguous
    ]
    assert ambiguous_pairs and all(pair == {"l1", "l2"} for pair in ambiguous_pairs)


def test_model_does_not_depend_on_partitioning(labelled, identifier, as_if_huge):
    refitted = LanguageIdentifier.fit(labelled.repartition(7), max_documents=240)
    assert np.array_equal(refitted.classifier.weights, identifier.classifier.weights)


@pytest.mark.parametrize("learnt", ["true", "lang = 'l1'", "false"])
def test_save_and_load_preserve_predictions(spark, labelled, out_dir, learnt):
    fitted = LanguageIdentifier.fit(labelled.filter(learnt), max_documents=72)
    fitted.save(spark, out_dir)
    texts = [
        None,
        *(generate_text(language, 2, random.Random(5)) for language in range(12)),
    ]
    loaded = LanguageIdentifier.load(spark, out_dir)
    assert predict_languages(spark, loaded, texts) == predict_languages(
        spark, fitted, texts
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts_without_letters = [None, "", " \n", "12 ½ ² Ⅷ _ 👩‍👩‍👧"]
    rows = [(None, text, "xx") for text in texts_without_letters]
    rows += [(1, "one", "en"), (1, "one", "en"), (1, "é", None)]
    docs = spark.createDataFrame(rows, LABELLED_SCHEMA).selectExpr(
        "*", "7 AS language", "7 AS count"
    )

    def fit_and_predict(training_docs):
        result = LanguageIdentifier.fit(training_docs).identify(docs).collect()
        assert [(*row[:3], row["count"]) for row in result] == [
            (*row, 7) for row in rows
        ]
        return [row.language[:2] for row in result]

    assert fit_and_predict(docs) == [("und", 0)] * 4 + [("en", 1)] * 3
    assert fit_and_predict(docs.limit(0)) == [("und", 0)] * 7


def test_held_out_accuracy_is_high_without_label_leakage(spark, samples, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    docs = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist()
    masked_docs = [
        doc | {"lang": "leaked"} if is_held_out(doc["doc_id"]) else doc for doc in docs
    ]
    rows = document_languages(
        spark, write_corpus(spark, tmp_path, documents=masked_docs)
    ).collect()
    true_labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    assert sorted(row[:2] for row in rows) == [
        (n, is_held_out(n)) for n in sorted(true_labels)
    ]
    assert all(0 <= row.score <= 1 and row.lang_pred != "leaked" for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
