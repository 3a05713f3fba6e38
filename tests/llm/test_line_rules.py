"""All lines in these tests, including junk text and addresses, are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import avg, col

from docketflow.llm.line_rules import LINE_RULES, clean_lines, evaluate_quality
from docketflow.llm.queries import line_quality
from docketflow.llm.tables import read_corpus
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    frame,
    read_sample_texts,
    random_sentences,
    words,
)

PROSE = "\n".join(random_sentences(random.Random(1), 6))
# Tokens used to generate random lines, with their sampling weights.
TOKEN_WEIGHTS = {
    "ordinary": 20,
    "words": 20,
    "v1.5": 3,
    "end.": 6,
    "“said.”": 2,
    "Home": 6,
}
TOKEN_WEIGHTS |= {"|": 8, "WOW!!": 3, "###": 4, "©": 1, "Privacy Policy": 1}


def statistics(text):
    tokens = words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)),
        len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        ),
    )


def plain_verdict(line):
    """Apply the line rules without regexes. Only valid for lines built from ``TOKEN_WEIGHTS``."""
    tokens = line.split()
    threshold = max(2, len(line) / 25)
    if not tokens:
        return None
    if len(line) <= 200 and ("©" in line or "privacy policy" in line.lower()):
        return "boilerplate"
    alnum_tokens = "".join(
        character if character.isalnum() else " " for character in line
    ).split()
    if alnum_tokens == ["Home"] or tokens.count("|") >= threshold:
        return "navigation"
    ends_sentence = any(token.rstrip("”")[-1] in ".!" for token in tokens)
    symbol_runs = sum(token.endswith(("!!", "###")) for token in tokens)
    return "punctuation" if not ends_sentence or symbol_runs >= threshold else None


def test_line_failures_and_filtering_match_reference(spark):
    rng = random.Random(2)

    def random_line():
        length = rng.choice([0, 1, 6, 40])
        return " ".join(
            rng.choices(list(TOKEN_WEIGHTS), TOKEN_WEIGHTS.values(), k=length)
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(6))) for _ in range(500)
    ]
    seen_outcomes = set()
    for row in evaluate_quality(frame(spark, enumerate(texts)), min_words=5).collect():
        lines = row.text.split("\n")
        clean_text = "\n".join(line for line in lines if not plain_verdict(line))
        n_words, *_, n_repeats = statistics(row.text)
        passes_base = n_words >= 5 and 2 * n_repeats <= n_words
        should_keep = (
            passes_base
            and bool(words(clean_text))
            and 2 * len(clean_text) >= len(row.text)
        )
        assert (row.line_failures, row.clean_text) == (
            list(map(plain_verdict, lines)),
            clean_text,
        )
        assert row.kept == should_keep
        seen_outcomes.update(row.line_failures, [should_keep])
    assert seen_outcomes == {
        None,
        "boilerplate",
        "navigation",
        "punctuation",
        True,
        False,
    }


def test_reports_first_failed_rule_for_each_line(spark):
    expected = {
        "A plain sentence.": None,
        "": None,
        "She said “stop.”": None,
        "This ends in an address. Write to a@example.org": None,
        "Either this | or that, they said.": None,
        "Wow!! That was a surprise to all of us who had come.": None,
        "The privacy policy " + "of that firm was long, " * 10 + "too.": None,
        "© 2024 Example | All Rights Reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "Home | News | Sport | Weather.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "  Read more...": "navigation",
        "a heading without an end": "punctuation",
        "version 1.5 of example.org": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "some### words$$$ here.": "punctuation",
    }
    row = clean_lines(frame(spark, [(1, "\n".join(expected))])).first()
    assert row.line_failures == list(expected.values())
    assert row.clean_text == "\n".join(
        line for line, rule in expected.items() if not rule
    )


def test_every_phrase_separator_and_sentence_end_is_recognised(spark):
    phrases = (
        "©, (C) 2024, Copyright 1999, ALL RIGHTS RESERVED, Alle Rechte vorbehalten, "
        "TOUS DROITS RÉSERVÉS, Todos los derechos reservados, Licensed under, released under, "
        "Privacy Policy, terms of use, Terms of Service, cookie policy, coo\u212aie ſettings, "
        "uses cookies, Accept cookies, enable JavaScript, Subscribe to our newsletter, Lorem ipsum"
    ).split(", ")
    expected = {
        f"{prefix}{phrase}.": "boilerplate"
        for phrase in phrases
        for prefix in ("", "x")
    }
    expected |= {
        f"One{sep}two{sep}three.": "navigation" for sep in [*"|•·›", " » ", " / "]
    }
    expected |= dict.fromkeys(
        ["A policy of use.", "In 2024.", "Either/or, and/or a>b."]
    )
    expected |= dict.fromkeys(
        ["Why?", "So… it", "Done.\r", "Done.\tYes", "(So.) it", "終。a"]
    )
    expected |= dict.fromkeys(["a.b", "Done.\u00a0Yes"], "punctuation")
    expected |= {
        f"No{symbol * 2} no{symbol * 2} no.": "punctuation" for symbol in "!?#*$%&"
    }
    row = clean_lines(frame(spark, [(1, "\n".join(expected))])).first()
    assert dict(zip(expected, row.line_failures)) == expected


def test_rules_return_null_for_null_line(spark):
    rule_columns = [rule(col("text")) for rule in LINE_RULES.values()]
    assert frame(spark, [(1, None)]).select(rule_columns).collect() == [
        (None, None, None)
    ]


def test_prefilters_run_before_expensive_regexes(spark):
    plan = get_executed_plan(clean_lines(frame(spark, [(1, PROSE)])))
    for prefilter, expensive_regex in [
        (r"(?iu) (\d{4}|", "lorem ipsum"),
        (", •)", "[|•·›]"),
        ("EndsWith(", "[.!?…]"),
        (", %)", "[!?#*$%&]"),
    ]:
        assert 0 < plan.find(prefilter) < plan.find(expensive_regex)


def test_rejects_documents_with_more_than_half_of_text_removed(spark):
    texts = ["Good one.\nbad line", "Good one.\nbad lines", "bad", " \n", "", None]
    rows = clean_lines(frame(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [(row.loss, row.kept) for row in rows] == [
        (0.5, True),
        (10 / 19, False),
        (1.0, False),
        *[(0.0, False)] * 3,
    ]


def test_short_and_repetitive_texts_fail_regardless_of_line_rules(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([f"w{i}." for i in range(n_distinct)] + ["again."] * n_repeated)

    texts = [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
    rows = evaluate_quality(frame(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.base_failed for row in rows] == [True, False, False, True]
    assert [row.kept for row in rows] == [False, True, True, False]


def test_statistics_match_reference(spark, samples):
    long_texts = ["a b c d. " * 50_000, "!" * 300_000, "| " * 100_000]
    texts = (
        EDGE_CASE_TEXTS
        + long_texts
        + [text for _, text in read_sample_texts(samples / "sf0.001")]
    )
    rows = evaluate_quality(frame(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [tuple(row.statistics) for row in rows] == list(map(statistics, texts))


def test_statistics_do_not_depend_on_neighbouring_rows(spark):
    texts = [
        "a b",
        "c",
        None,
        "a b c",
        "a b c",
        " a b c a b c\n",
        "",
        "a",
        "b c a b",
        *EDGE_CASE_TEXTS,
    ]
    rows = evaluate_quality(
        frame(spark, [(1, text) for text in texts * 100]).coalesce(1)
    ).collect()
    assert Counter(row.text for row in rows) == Counter(texts * 100)
    assert all(tuple(row.statistics) == statistics(row.text) for row in rows)


def test_invalid_utf8_bytes_count_as_word_characters(spark):
    docs = spark.sql("SELECT cast(X'ff2061c320a90a85a0' AS string) AS text")
    assert tuple(evaluate_quality(docs).select("statistics.*").first()) == (
        4,
        5,
        0,
        0,
        0,
    )


def test_rules_run_once_per_line_regardless_of_selected_columns(spark):
    filtered_df = (
        clean_lines(frame(spark, [(1, "A line.\n" * 30_000)]))
        .filter("kept")
        .select("doc_id")
    )
    assert get_executed_plan(filtered_df).count("lorem ipsum") == 1
    assert filtered_df.collect() == [(1,)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = frame(spark, [(None, PROSE), (1, PROSE), (1, PROSE)])
    quality_df = evaluate_quality(
        docs.selectExpr("*", "'x' AS KEPT", "1 AS statistics", "2 AS `a.b`")
    )
    assert [(row.kept, row["a.b"]) for row in quality_df.collect()] == [(True, 2)] * 3
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_line_quality_agrees_with_labels_without_shuffle(spark, samples):
    folder = str(samples / "sf0.01")
    quality_df = line_quality(spark, folder)
    labelled_df = quality_df.filter("n_words >= 50").join(
        read_corpus(spark, folder, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.03
    assert "Exchange" not in get_executed_plan(quality_df)
