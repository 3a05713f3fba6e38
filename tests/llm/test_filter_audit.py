import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from docketflow.llm.filter_audit import (
    audit_filter_orders,
    count_failures,
    compute_failure_masks,
    standard_rules,
    trace_filter_order,
)
from docketflow.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions
from docketflow.llm.tables import SCHEMAS
from tests.helpers import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, get_executed_plan, words

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def failures(doc_id, text, rows):
    doc_words = words(text)
    earlier_texts = (
        other or "" for n, other, _ in rows if None not in (n, doc_id) and n < doc_id
    )
    failure_flags = [
        len(doc_words) < 50,
        100 * len(set(doc_words)) < 65 * len(doc_words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        any(symbol in text for symbol in "#$%&*|"),
        text in earlier_texts,
    ]
    return {rule for rule, failed in zip("ABCDE", failure_flags) if failed}


def reference_audit(rows, labels):
    """Yield the expected audit rows by applying the filters in every order."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    evaluated_docs = [
        (n, source or "", failures(n, text or "", rows)) for n, text, source in rows
    ]
    for group in {group for _, group, _ in evaluated_docs}:
        group_docs, steps = [
            (n, failed) for n, source, failed in evaluated_docs if source == group
        ], []
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, rule in enumerate(order, 1):
                removed = [n for n, failed in remaining if rule in failed]
                remaining = [
                    (n, failed) for n, failed in remaining if rule not in failed
                ]
                redundant = sum(rule in failed for _, failed in group_docs) - len(
                    removed
                )
                unique = sum(failed == {rule} for _, failed in group_docs)
                removed_per_label = (
                    sum(n in labelled_ids for n in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    *removed_per_label,
                )
                steps.append((rule, order, step, *counts))
        shapley = {
            rule: sum(row[4] for row in steps if row[0] == rule) for rule in "ABCDE"
        }
        yield from ((group, *row, shapley[rule]) for rule, *row in steps)


def run_count_failures(spark, rows, labels=(), rules=None):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    docs_with_name_collisions = docs.selectExpr(
        "*", "7 AS hash", "7 AS part", "7 AS words", "7 AS good"
    )
    labels_df = spark.createDataFrame(list(labels), SCHEMAS["labels"])
    return count_failures(
        docs_with_name_collisions,
        labels_df,
        standard_rules() if rules is None else rules,
    )


def test_audit_matches_reference_for_every_filter_order(spark, at_either_size):
    rng = random.Random(1)

    def generate_text():
        length = rng.choice([49, 50, 100])
        vocab_size = rng.choice([64, 65, 100, 100, 20])
        text = " ".join(f"w{n % vocab_size}" for n in range(length))
        return rng.choice([text, text.upper()]) + rng.choice(["", "", "é", "#", "|"])

    texts = (
        [generate_text() for _ in range(120)]
        + EDGE_CASE_TEXTS * 2
        + ["A" + "é" * 19, "A" + "é" * 18]
    )
    ids = rng.sample(range(-100, 100), len(texts))
    rows = [
        (n, text, rng.choice(["web", "web", "", None, "é"]))
        for n, text in zip(ids, texts)
    ]
    rows += [
        *rows[:9],
        (ids[0], "same id", "web"),
        (None, texts[0], "web"),
        (None, "new", "only"),
    ]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1, 2])) for n in ids[:90] * 2
    ]
    labels += [(None, 1, 1), (1000, 1, 1)]
    audit = audit_filter_orders(run_count_failures(spark, rows, labels), "ABCDE")
    assert sorted(audit.collect()) == sorted(reference_audit(rows, labels))


def test_heavily_duplicated_text_keeps_one_original(spark, as_if_huge):
    rows = [
        (n, "hot" if n % 3 else str(n), "a" if n == 1 else "b") for n in range(6000)
    ]
    masks = run_count_failures(spark, rows, rules={}).select(
        "part", "mask", "documents"
    )
    assert sorted(masks.collect()) == [("a", 0, 1), ("b", 0, 2000), ("b", 1, 3999)]


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("long") * 0
    )
    rows = [(1, "one", "a"), (2, "two", "a"), (3, "two", "a")]
    masks = run_count_failures(spark, rows, rules={}).select("mask", "documents")
    assert sorted(masks.collect()) == [(0, 2), (1, 1)]


def test_audits_custom_rules(spark):
    rules = {"X": col("text").contains("x"), "N": lit(None).cast("boolean")}
    rows = [(1, "x", "a"), (2, "x", "a"), (3, "y", "a")]
    audit = audit_filter_orders(
        run_count_failures(spark, rows, rules=rules), "XNE"
    ).filter("filter_order = 'ENX'")
    steps = audit.select("step", "kept", "removed", "redundant", "shapley").collect()
    assert sorted(steps) == [(1, 2, 1, 0, 3), (2, 2, 0, 0, 0), (3, 1, 1, 1, 9)]


def test_traces_each_document_to_first_failing_filter(spark):
    clean_text = " ".join(f"w{n}" for n in range(60))
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} #",
        clean_text.upper(),
        "word " * 60,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(n, text, "web") for n, text in enumerate(texts)]
    masks = compute_failure_masks(
        spark.createDataFrame(rows * 2, DOCUMENT_SCHEMA), standard_rules()
    )
    for order in ("EDCBA", "BD", ""):
        traced = trace_filter_order(masks, "ABCDE", order).drop("part", "mask")
        failed_by_doc = [
            [rule for rule in order if rule in failures(n, text or "", rows)]
            for n, text, _ in rows
        ]
        expected = [
            (n, 2, failed, failed[0] if failed else None)
            for n, failed in enumerate(failed_by_doc)
        ]
        assert sorted(traced.collect()) == expected
    with pytest.raises(ValueError, match="called X"):
        trace_filter_order(masks, "ABCDE", "AX")


def test_handles_long_text_and_empty_input_and_rejects_too_many_filters(spark):
    docs = spark.sql("SELECT 1 AS doc_id, repeat('Z', 300000) AS text, 7 AS source")
    labels = spark.createDataFrame([], SCHEMAS["labels"])
    assert count_failures(docs, labels, standard_rules()).collect() == [
        ("7", 0b101, 1, 0, 0)
    ]
    assert audit_filter_orders(run_count_failures(spark, []), "ABCDE").collect() == []
    with pytest.raises(ValueError, match="every order"):
        audit_filter_orders(docs, "ABCDEFGH")


def test_report_matches_sql_and_joins_only_duplicate_candidates(
    spark, samples, as_if_huge
):
    sample_dir = str(samples / "sf0.01")
    result = filter_interactions(spark, sample_dir)
    assert_matches_sql(result, FILTER_INTERACTIONS_SQL, sample_dir)
    plan = get_executed_plan(result)
    assert "LeftSemi" in plan and not re.search("Cartesian|NestedLoop|Python", plan)
    assert not re.search(r"FileScan parquet \[[^]]*text", plan)
