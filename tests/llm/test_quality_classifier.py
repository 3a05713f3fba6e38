import math
import random
import re
import zlib
from operator import mul
from types import SimpleNamespace

import numpy as np
import pytest

from docketflow.llm import quality_classifier
from docketflow.llm.attention import GatedAttention, TrainingConfig
from docketflow.llm.passages import NUM_FEATURES, randomize_letters, passage_features
from docketflow.llm.quality_classifier import QualityClassifier
from docketflow.llm.queries import quality_scores
from docketflow.llm.tables import read_corpus, read_training_labels
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, random_words, read_sample_texts

SHORT_TRAINING = TrainingConfig(steps=5)
LABEL_SCHEMA = "doc_id long, quality int"


def test_forward_pass_matches_reference():
    rng = np.random.default_rng(3)
    initial_weights = GatedAttention.untrained(
        4, TrainingConfig(encoding_size=3, attention_size=2)
    ).weights
    w = {name: rng.normal(size=value.shape) for name, value in initial_weights.items()}
    bag = rng.normal(size=(5, 4))

    def dot(left, right):
        return sum(map(mul, left, right))

    def sigmoid(value):
        return 1 / (1 + math.exp(-value))

    def apply_layer(name, inputs, activation):
        units = zip(w[name].T, w[f"{name}_bias"])
        return [activation(dot(inputs, weights) + bias) for weights, bias in units]

    encodings = [apply_layer("encoder", passage, math.tanh) for passage in bag]
    exp_logits = []
    for encoding in encodings:
        gated = map(
            mul,
            apply_layer("content", encoding, math.tanh),
            apply_layer("gate", encoding, sigmoid),
        )
        exp_logits.append(math.exp(dot(gated, w["attention"])))
    expected_attention = [x / sum(exp_logits) for x in exp_logits]
    pooled = [dot(expected_attention, unit) for unit in zip(*encodings)]
    score, attention = GatedAttention(w).predict(bag)
    assert attention == pytest.approx(expected_attention)
    assert score == pytest.approx(
        sigmoid(dot(pooled, w["classifier"]) + w["classifier_bias"])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = GatedAttention.untrained(
        4, TrainingConfig(encoding_size=3, attention_size=2)
    ).weights
    weights = {
        name: rng.normal(size=value.shape) for name, value in initial_weights.items()
    }
    bags = [rng.normal(size=(n, 4)) for n in (1, 3, 6)]
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(overrides):
        scores = np.array(
            [GatedAttention(weights | overrides).predict(bag)[0] for bag in bags]
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients = GatedAttention(weights).gradients(bags, labels)
    for name, value in weights.items():
        perturbation = rng.normal(size=value.shape) * 1e-6
        loss_delta = (
            compute_loss({name: value + perturbation})
            - compute_loss({name: value - perturbation})
        ) / 2
        assert (gradients[name] * perturbation).sum() == pytest.approx(
            loss_delta, rel=1e-4
        )


def test_attention_identifies_corrupted_passage_in_unseen_documents(spark):
    rng = random.Random(2)

    def make_text(n_passages, corrupted_index):
        passages = [random_words(rng, 64) for _ in range(n_passages)]
        if corrupted_index is not None:
            passages[corrupted_index] = [
                f"{word}$$$" for word in passages[corrupted_index]
            ]
        return " ".join(word for passage in passages for word in passage)

    docs = frame(
        spark,
        [(n, make_text(8, None if n % 2 else rng.randrange(8))) for n in range(80)],
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(80)], LABEL_SCHEMA)
    held_out_docs = frame(spark, [(1, make_text(30, None)), (2, make_text(30, 29))])
    clean, corrupted = (
        QualityClassifier.fit(docs, labels)
        .score(held_out_docs)
        .orderBy("doc_id")
        .collect()
    )
    assert clean.quality.score > 0.9 and corrupted.quality.score < 0.3
    assert np.argmax(corrupted.quality.attention) == 29
    assert sum(corrupted.quality.attention) == pytest.approx(1)


def test_held_out_accuracy_on_sample_data(spark, samples):
    folder = str(samples / "sf0.01")
    labels = dict(read_corpus(spark, folder, "labels").drop("toxic").collect())
    rows = quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean(
            [labels[doc_id] == prediction for doc_id, prediction in held_out.items()]
        )
        > 0.95
    )
    training_ids = {row.doc_id for row in read_training_labels(spark, folder).collect()}
    assert training_ids == labels.keys() - held_out.keys()


def test_rejects_text_with_letters_replaced_by_random_consonants(spark, samples):
    folder, rng = samples / "sf0.01", random.Random(4)
    docs = read_corpus(spark, str(folder))
    labels = read_training_labels(spark, str(folder))
    # Apply synthetic corruption to the sample texts.
    corrupted_rows = [
        (doc_id, re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text))
        for doc_id, text in read_sample_texts(folder)[:200]
    ]
    assert (
        QualityClassifier.fit(docs, labels)
        .keep(frame(spark, corrupted_rows), 0.3)
        .count()
        <= 20
    )


@pytest.mark.parametrize(
    "bound, expected", [({"max_documents": 7}, 7), ({"max_passages": 9}, 4)]
)
def test_training_sample_size_is_bounded(spark, monkeypatch, bound, expected):
    captured_bags = []
    monkeypatch.setattr(
        GatedAttention, "fitted", lambda _, bags, *args: captured_bags.append(bags)
    )
    docs = frame(spark, [(n, "word " * 100) for n in range(30)])
    labels = spark.createDataFrame([(n, 1) for n in range(300)], LABEL_SCHEMA)
    QualityClassifier.fit(docs, labels, **bound)
    assert [len(bag) for bag in captured_bags[0]] == [2] * expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a"),
        (-1, "a"),
        (-1, "a"),
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 200_000]),
    ]
    docs = frame(spark, rows).selectExpr("*", "7 AS quality", "7 AS row", "7 AS label")
    label_rows = [
        (None, 1),
        (-1, 0),
        (-1, 1),
        (0, 1),
        (1, None),
        (3, 0),
        (3, 0),
        (99, 1),
    ]
    labels = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    classifier = QualityClassifier.fit(docs, labels, training=SHORT_TRAINING)
    scores = [
        row.quality.score for row in classifier.score(docs).orderBy("doc_id").collect()
    ]
    assert len(scores) == len(rows) and all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4] == scores[5]
    assert [row[2:] for row in classifier.keep(docs, 0).collect()] == [(7, 7, 7)] * len(
        rows
    )

    untrained_classifier = QualityClassifier.fit(docs.limit(0), labels)
    assert {
        row.quality.score for row in untrained_classifier.score(docs).collect()
    } == {0.5}
    assert untrained_classifier.keep(docs.limit(0), 0.3).collect() == []


def test_extracts_features_for_short_texts_in_one_batch(spark, monkeypatch):
    def fake_passage_features(texts, passage_words):
        return [float(len(texts))] * len(texts)

    monkeypatch.setattr(quality_classifier, "passage_features", fake_passage_features)
    classifier = QualityClassifier(SimpleNamespace(predict=lambda bag: (bag, [])), 64)
    docs = frame(spark, enumerate(["some words"] * 40)).coalesce(1)
    assert [row.quality.score for row in classifier.score(docs).collect()] == [40] * 40


def test_batch_scores_exactly_match_individual_scores(spark):
    rng = np.random.default_rng(5)
    initial_weights = GatedAttention.untrained(NUM_FEATURES).weights
    network = GatedAttention(
        {name: rng.normal(0, 0.3, w.shape) for name, w in initial_weights.items()}
    )
    rows = [
        (None, "a b"),
        (-1, "b c"),
        (-1, "b c"),
        *enumerate([*EDGE_CASE_TEXTS, "a b c " * 50_000]),
    ]
    scored_rows = QualityClassifier(network, 64).score(frame(spark, rows, 1)).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        (bag,) = passage_features([(row.text or "").encode()], 64)
        score, attention = network.predict(bag)
        assert tuple(row.quality) == (score, attention.tolist())


def test_labels_stay_aligned_when_some_texts_cannot_be_augmented(spark, monkeypatch):
    training_examples = []
    monkeypatch.setattr(
        GatedAttention,
        "fitted",
        lambda _, *args: training_examples.extend(zip(*args[:2])),
    )
    docs = frame(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "no id")],
        1,
    )
    labels = spark.createDataFrame(
        [(n, 1) for n in range(len(EDGE_CASE_TEXTS))], LABEL_SCHEMA
    )
    QualityClassifier.fit(docs, labels, garble_every=1)
    positives = [((text or "").encode(), 1) for text in EDGE_CASE_TEXTS]
    negatives = [
        (randomize_letters(text), 0) for text, _ in positives if randomize_letters(text)
    ]
    assert 0 < len(negatives) < len(positives)
    assert sorted((bag.tobytes(), label) for bag, label in training_examples) == sorted(
        (passage_features([text], 64)[0].astype(np.float16).tobytes(), label)
        for text, label in positives + negatives
    )
