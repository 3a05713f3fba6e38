"""Tests for feed response parsing and item transformations, with hand-computed expected results."""

import json

import pytest
from docketflow.jobs.items import store_feed_records, validate_items
from docketflow.operators.settings import Settings
from docketflow.plans import feeds, progress
from docketflow.sources.tables import read_table
from tests.helpers import (
    account,
    at,
    configured,
    poll,
    read_rows,
    record,
    collect_sorted_tuples,
)

VALID_ITEM = {
    "Id": 1,
    "Pasta": 2,
    "Data": "2025-03-09T02:30:00",
    "Texto": "ação",
    "NumeroProcesso": " ",
}


def test_classifies_all_poll_outcomes(spark, data_dir):
    # The malformed bodies are synthetic test data.
    cases = [
        (None, "[1]", "transport_error", 0),
        (401, "[1]", "unauthorized", 0),
        (599, "[1]", "http_error", 0),
        (200, None, "bad_json", 0),
        (200, " ", "bad_json", 0),
        (200, "[1,", "bad_json", 0),
        (200, "[NaN]", "bad_json", 0),
        (304, " [1, null, 1]\n", "ok", 3),
        (200, '{"Publicacoes": [{}]}', "ok", 1),
        (200, '{"Publicacoes": [], "Publicacoes": [1, 2]}', "ok", 2),
        (200, "[1] trailing text", "ok", 1),
        (200, "[]", "empty", 0),
        (200, '{"publicacoes": [1]}', "empty", 0),
        (200, "null", "bad_shape", 0),
        (200, '"[1]"', "bad_shape", 0),
        (200, '{"Publicacoes": null}', "bad_shape", 0),
        (200, '{"Publicacoes": "[1]"}', "bad_shape", 0),
        (200, '{"Publicacoes": {"Id": 1}}', "bad_shape", 0),
    ]
    in_dir = data_dir(
        polls=[poll(n, case[1], status=case[0]) for n, case in enumerate(cases)]
    )
    outcomes = collect_sorted_tuples(
        feeds.classify_polls(spark, in_dir), "poll_id", "outcome", "item_count"
    )
    assert outcomes == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_classifies_bodies_exceeding_spark_parser_limits(spark, data_dir):
    # The bodies are synthetic; `N` is a placeholder for a number too long for Spark's parser.
    cases = [
        (" [ N , 1 ] ", "ok", 2),
        ('{"a": N, "Publicacoes": [1], "Publicacoes": [1, "],"]}', "ok", 2),
        ('{"a": N, "Publicacoes": [ ]}', "empty", 0),
        ('{"a": [N]}', "empty", 0),
        ('{"Publicacoes": N}', "bad_shape", 0),
        ("N", "bad_shape", 0),
        ("[N,]", "bad_json", 0),
        ("[N 1]", "bad_json", 0),
        ("{1: [N]}", "bad_json", 0),
        ('{"Publicacoes": [N]', "bad_json", 0),
        ("[" * 50_000, "bad_json", 0),
    ]
    polls = [poll(n, case[0].replace("N", "1" * 1001)) for n, case in enumerate(cases)]
    classified_df = feeds.classify_polls(spark, data_dir(polls=polls))
    outcomes = collect_sorted_tuples(classified_df, "poll_id", "outcome", "item_count")
    assert outcomes == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_unparseable_item_does_not_affect_others_with_strict_parsing(
    spark, data_dir, out_dir
):
    # Each synthetic item violates one constraint of Spark's parser.
    unparseable = [
        f'{{"Id": 5, "Texto": "{"x" * 20_100_000}"}}',
        "1" * 1001,
        f'{{"{"k" * 50_001}": 1}}',
        "[" * 1001 + "]" * 1001,
        "[" * 50_000 + '"]"' + "]" * 50_000,
        '{"Id": 5, "Id": 6}',
    ]
    bodies = [
        f'{{"Publicacoes": [{{"Id": 1}}, {item}, {{"Id": 2}}]}}' for item in unparseable
    ]
    in_dir = data_dir(polls=[poll(n, body) for n, body in enumerate(bodies)])
    with configured(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        unwrapped_df = feeds.unwrap_envelope(spark, in_dir)
        rows = collect_sorted_tuples(
            unwrapped_df, "poll_id", "pos", "item_type", "item_id"
        )
        validate_items(spark, in_dir, out_dir)

    assert [row[3] for row in rows] == [1, None, 2] * 6
    assert [
        row[2] for row in rows[1::3]
    ] == "object number object array array object".split()
    invalid = [
        row
        for row in read_rows(out_dir, "invalid_items")
        if row["reasons"] == "unreadable"
    ]
    assert sorted(row["item"] for row in invalid) == sorted(unparseable)


def test_bare_and_wrapped_arrays_match_and_ids_must_be_int64(spark, data_dir):
    array = '[{"Id":0},{"Id":0},{"Id":"1"},{"Id":1.0},{"Id":1e2},{"Id":9223372036854775808},null]'
    in_dir = data_dir(polls=[poll(1, array), poll(2, f'{{"Publicacoes":{array}}}')] * 2)
    expected = [("object", 0)] * 2 + [("object", None)] * 4 + [("null", None)]
    unwrapped_df = feeds.unwrap_envelope(spark, in_dir)
    assert collect_sorted_tuples(
        unwrapped_df, "poll_id", "pos", "item_type", "item_id"
    ) == [
        (poll_id, pos, *item) for poll_id in (1, 2) for pos, item in enumerate(expected)
    ]


def test_validation_routes_each_item_to_one_table_with_failure_reasons(
    spark, data_dir, out_dir
):
    items = [
        VALID_ITEM,
        {},
        [VALID_ITEM],
        VALID_ITEM | {"Pasta": 0, "Data": "2025-02-29T00:00:00"},
    ]
    polls = [poll(1, items, "distributions"), poll(2, "<html>"), poll(3, [])]
    validate_items(spark, data_dir(polls=polls * 2), out_dir)
    assert [row["body"] for row in read_rows(out_dir, "invalid_polls")] == ["<html>"]
    assert [row["pos"] for row in read_rows(out_dir, "valid_items")] == [0]
    invalid = sorted(read_rows(out_dir, "invalid_items"), key=lambda row: row["pos"])
    assert [json.loads(row["item"]) for row in invalid] == items[1:]
    assert [row["reasons"] for row in invalid] == [
        "bad_id, bad_folder, bad_date, no_text, no_case_number",
        "not_object",
        "bad_folder, bad_date",
    ]


def test_only_null_and_empty_settings_are_missing(spark, data_dir):
    accounts = [
        account(1, pub_user=" ", sink_url="0"),
        account(2, sink_url="", pub_user=None),
    ]
    missing_df = feeds.missing_required(spark, data_dir(accounts=accounts))
    assert collect_sorted_tuples(missing_df) == [(2, "pub_user, sink_url", 2)]


def test_account_setting_overrides_shared_setting(spark, data_dir):
    in_dir = data_dir(accounts=[account(1), account(2, pub_user="")])
    settings = Settings(read_table(spark, in_dir, "accounts"), {"pub_user": "everyone"})
    resolved_df = settings.attach(spark.range(1, 4).toDF("account_id"), ["pub_user"])
    assert collect_sorted_tuples(resolved_df) == [
        (1, "pub1"),
        (2, "everyone"),
        (3, "everyone"),
    ]


def test_drops_empty_ack_keys_without_trimming_whitespace(spark, data_dir):
    keys = [" ", "0", [0], -3, None, False, 0, -0.0, "", [], {}]
    rows = [
        record(n, {"NumeroProcesso": key}, feed="distributions")
        for n, key in enumerate(keys)
    ]
    assert collect_sorted_tuples(
        progress.nonempty_keys(spark, data_dir(feed_records=rows))
    ) == [
        (0, 1, "string", " "),
        (1, 1, "string", "0"),
        (2, 1, "array", None),
        (3, 1, "number", "-3"),
    ]
