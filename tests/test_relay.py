"""Tests for the relay and its recovery jobs, verified against the requests they send."""

import json
import os
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pytest

from docketflow.jobs.confirmations import ack_case_numbers, ack_id_batches
from docketflow.jobs.fetching import scan_feeds
from docketflow.jobs.items import store_feed_records
from docketflow.jobs.recovery import ATTEMPT_HEADER, drain_backlog, relay_resume
from docketflow.jobs.relay import (
    deliver_documents,
    relay_and_confirm,
    relay_feeds,
    relay_live,
)
from docketflow.operators.settings import Settings
from docketflow.plans.deliveries import relay_summary
from docketflow.plans.progress import stopped_runs
from docketflow.protocol import REQUIRED_SETTINGS
from docketflow.sources.http import Response
from docketflow.sources.tables import read_table
from docketflow.streaming.relay import relay_stream
from tests.helpers import (
    account,
    ack,
    at,
    poll,
    read_rows,
    receipt,
    record,
    collect_sorted_tuples,
)
from tests.services import respond_by_item_id, made_up_secret


def publications(poll_id, *ids, **overrides):
    return poll(poll_id, [{"Id": n} for n in ids], **overrides)


def distributions(poll_id, case_numbers_by_id):
    items = [
        {"Id": n, "NumeroProcesso": number} for n, number in case_numbers_by_id.items()
    ]
    return poll(poll_id, items, "distributions")


def test_relay_feeds_posts_every_item_and_stores_every_response(
    spark, data_dir, services, out_dir
):
    polls = [
        poll(1, [{"Id": 1, "Texto": "ação", "Pasta": 5}], "distributions"),
        poll(2, [{"Id": 2}, {"Id": 3}, {"Id": 2}, "no object"]),
        publications(3, 9, account_id=2),
        publications(4, 9, account_id=3),
        poll(5, "[{"),
    ]
    input_dir = data_dir(
        polls=polls * 2, accounts=[account(1), account(2, sink_url="")]
    )
    result_df = relay_feeds(
        spark,
        input_dir,
        out_dir,
        services.client(respond_by_item_id({2: 500, 3: None})),
    )

    for _ in range(2):
        assert collect_sorted_tuples(
            result_df, "seq", "item_id", "status", "outcome"
        ) == [
            (1, 2, 500, "rejected"),
            (2, 3, None, "transport_error"),
            (3, 2, 500, "rejected"),
            (4, None, 200, "delivered"),
            (5, 1, 200, "delivered"),
        ]
    assert len(services.requests()) == 5
    (post,) = (
        request
        for request in services.posts()
        if request["body"]["descricao"] == "ação"
    )
    assert (post["url"], post["timeout"]) == ("https://cases1.example/documents", 30)
    assert post["headers"] == {
        "Authorization": "Bearer s3cret-of-TOKEN_1",
        "Idempotency-Key": "distributions:1",
        "Content-Type": "application/json",
        "Accept": "application/json",
    }

    rejections = read_rows(out_dir, "rejections")
    assert [row["body"] for row in rejections] == ["reply to publications:2"] * 2
    assert [row["body"] for row in read_rows(out_dir, "quarantined_polls")] == ["[{"]
    skipped_accounts = read_rows(out_dir, "skipped_accounts")
    missing_settings = {
        row["account_id"]: row["missing_settings"] for row in skipped_accounts
    }
    assert missing_settings == {2: "sink_url", 3: ", ".join(REQUIRED_SETTINGS)}
    for table in Path(out_dir).iterdir():
        assert "s3cret" not in str(read_rows(out_dir, table.stem))
    assert collect_sorted_tuples(relay_summary(spark, out_dir)) == [
        ("distributions", 1, 1, 0, 0),
        ("publications", 4, 1, 2, 1),
    ]


def test_stored_records_are_each_posted_once(spark, data_dir, services):
    records = [record(1, {"Id": 4}), record(2, {"Id": 4}), record(3, "{")]
    input_dir = data_dir(feed_records=records * 2, accounts=[account(1)])
    result_df = deliver_documents(
        spark, input_dir, None, services.client(respond_by_item_id({4: 400}))
    )
    assert collect_sorted_tuples(result_df, "record_id", "status") == [
        (1, 400),
        (2, 400),
        (3, 200),
    ]
    assert services.posted_keys() == ["", "publications:4", "publications:4"]


def test_worker_crash_retries_posts_without_duplicating_receipts(
    spark, data_dir, services, tmp_path
):
    def crash_worker_once(_):
        with suppress(FileExistsError):
            (tmp_path / "died").touch(exist_ok=False)
            os._exit(1)
        return Response(200)

    records = [record(n, {"Id": n}) for n in range(40)]
    input_dir = data_dir(feed_records=records, accounts=[account(1)])
    result_df = deliver_documents(
        spark, input_dir, None, services.client(crash_worker_once)
    )
    assert (tmp_path / "died").exists()
    assert collect_sorted_tuples(result_df, "record_id", "status") == [
        (n, 200) for n in range(40)
    ]
    assert set(services.posted_keys()) == {f"publications:{n}" for n in range(40)}


def test_acks_only_fully_accepted_items_and_cases_and_never_resends_accepted_items(
    spark, data_dir, services, out_dir
):
    input_dir = data_dir(
        accounts=[account(1)],
        receipts=[receipt(1, "publications:1", 201), receipt(2, "publications:2", 302)],
        polls=[
            publications(1, 1, 2, 3, 2, "4", "4"),
            distributions(
                2, {5: "whole", 6: "whole", 7: "partial", 8: "partial", 9: ""}
            ),
        ],
    )
    result_df = relay_and_confirm(
        spark,
        input_dir,
        out_dir,
        services.client(respond_by_item_id({3: 302, 8: None})),
    )
    assert collect_sorted_tuples(
        result_df, "item_id", "action", "status", "confirmed"
    ) == [
        (1, "skipped", None, True),
        (2, "sent", 200, True),
        (3, "sent", 302, False),
        (5, "sent", 200, True),
        (6, "sent", 200, True),
        (7, "sent", 200, False),
        (8, "sent", None, False),
        (9, "sent", 200, False),
    ]
    assert services.confirmations() == [{"Ids": [1, 2]}, {"NumeroProcesso": "whole"}]
    assert [row["item"] for row in read_rows(out_dir, "quarantined_items")] == [
        '{"Id": "4"}'
    ] * 2

    first_run_keys = services.posted_keys()
    relay_and_confirm(spark, input_dir, out_dir, services.client())
    assert services.posted_keys() == sorted(
        [*first_run_keys, "publications:3", "distributions:8"]
    )
    assert {"NumeroProcesso": "partial"} in services.confirmations()


def test_live_relay_polls_posts_and_acks(spark, data_dir, services, out_dir):
    body = '{"Publicacoes": [{"Id": 1}], "Distribuicoes": [{"Id": 2, "NumeroProcesso": "A"}]}'
    client = services.client(lambda _: Response(200, body), max_concurrency=2)
    input_dir = data_dir(accounts=[account(1), account(2, sink_token_ref=None)])
    for action in ("sent", "skipped"):
        result_df = relay_live(spark, input_dir, out_dir, client)
        assert collect_sorted_tuples(result_df, "item_id", "action") == [
            (1, action),
            (2, action),
        ]
    assert services.posted_keys() == ["distributions:2", "publications:1"]
    assert (
        services.confirmations() == [{"Ids": [1]}] * 2 + [{"NumeroProcesso": "A"}] * 2
    )
    assert len({row["poll_id"] for row in read_rows(out_dir, "polls")}) == 4


def test_stored_records_join_to_live_relay_receipts(spark, data_dir, services, out_dir):
    body = '{"Publicacoes": [{"Id": 1}, {"Id": 2}, {"Id": 1}, {"Id":3.0}], "Distribuicoes": 7}'
    client = services.client(lambda _: Response(200, body))
    input_dir = data_dir(accounts=[account(1)])
    for _ in range(2):
        relay_live(spark, input_dir, out_dir, client)
    items_by_record_id = dict(
        collect_sorted_tuples(
            store_feed_records(spark, out_dir, out_dir), "record_id", "item"
        )
    )

    posted_items = [
        items_by_record_id[row["record_id"]] for row in read_rows(out_dir, "receipts")
    ]
    assert sorted(posted_items) == ['{"Id": 1}', '{"Id": 2}']
    skip_reasons = sorted(
        row["reason"] for row in read_rows(out_dir, "skipped_records")
    )
    assert skip_reasons == ["delivered_before"] * 3 + ["no_id"] * 2 + ["served_again"]
    assert [row["item"] for row in read_rows(out_dir, "quarantined_items")] == [
        '{"Id":3.0}'
    ] * 2
    assert [row["outcome"] for row in read_rows(out_dir, "quarantined_polls")] == [
        "bad_shape"
    ] * 2
    assert stopped_runs(spark, out_dir).isEmpty()
    assert relay_resume(
        spark, out_dir, out_dir, client, Settings.read(spark, input_dir)
    ).isEmpty()
    assert len(services.posts()) == 2


@pytest.mark.parametrize("job", [relay_stream, relay_live, relay_and_confirm])
def test_failed_item_shared_by_two_cases_blocks_both_acks(
    spark, data_dir, services, job
):
    items = [
        {"Id": n, "NumeroProcesso": number} for n, number in zip([7, 7, 8, 9], "ABBC")
    ]

    def respond(request):
        if request.method == "GET":
            return Response(200, json.dumps({"Distribuicoes": items}))
        return respond_by_item_id({7: 500})(request)

    input_dir = data_dir(
        accounts=[account(1)], polls=[poll(1, items, "distributions")], receipts=[]
    )
    job(spark, input_dir, None, services.client(respond))
    assert services.confirmations() == [{"NumeroProcesso": "C"}]


@pytest.mark.parametrize("job", [deliver_documents, relay_feeds])
def test_batch_delivery_resumes_after_crash(
    spark, data_dir, services, out_dir, crash_before_writing, job
):
    records = [record(n, {"Id": n}) for n in range(30)]
    polls = [publications(1, *range(30))]
    input_dir = data_dir(accounts=[account(1)], feed_records=records, polls=polls)
    client = services.client(lambda _: Response(400), max_concurrency=2, wave_depth=5)
    with crash_before_writing("receipts", "wave2"):
        job(spark, input_dir, out_dir, client)
    assert 0 < len(services.posts()) < 30

    assert job(spark, input_dir, out_dir, client).count() == 30
    assert len(services.posts()) == len(read_rows(out_dir, "receipts")) == 30
    assert len(read_rows(out_dir, "rejections")) == 30
    assert len(list(Path(out_dir).glob("receipts.parquet/_queue/*/wave=*"))) == 3


def test_named_runs_are_idempotent_and_unnamed_runs_resend(
    spark, data_dir, services, out_dir
):
    input_dir = data_dir(accounts=[account(1)], feed_records=[record(1, {"Id": 1})])
    client = services.client(max_concurrency=None)
    for run_name, expected_post_count in [("fill", 1), ("fill", 1), ("", 2), ("", 3)]:
        deliver_documents(spark, input_dir, out_dir, client, name=run_name)
        assert len(services.posts()) == expected_post_count


def test_account_is_skipped_while_its_token_is_missing(
    spark, data_dir, services, out_dir
):
    def get_secret_except_token_2(name):
        return {}[name] if name == "TOKEN_2" else made_up_secret(name)

    input_dir = data_dir(
        accounts=[account(1), account(2)],
        polls=[publications(n, n, account_id=n) for n in (1, 2)],
    )
    client_missing_token = replace(services.client(), secrets=get_secret_except_token_2)
    relay_feeds(spark, input_dir, out_dir, client_missing_token)
    (skipped_account,) = read_rows(out_dir, "skipped_accounts")
    assert (skipped_account["account_id"], skipped_account["unset_secrets"]) == (
        2,
        "sink_token_ref",
    )

    store_feed_records(spark, input_dir, out_dir)
    settings = Settings.read(spark, input_dir)
    assert relay_resume(
        spark, out_dir, out_dir, client_missing_token, settings
    ).isEmpty()
    relay_resume(spark, out_dir, out_dir, services.client(), settings)
    assert services.posted_keys() == ["publications:1", "publications:2"]


def test_stream_recovers_from_crash_and_resends_only_failed_items(
    spark, data_dir, services, out_dir, crash_before_writing
):
    initial_polls = [publications(5, 1, 2, 3), poll(6, "<html>")]
    input_dir = data_dir(accounts=[account(1)], polls=initial_polls)
    with crash_before_writing("acks"):
        relay_stream(
            spark,
            input_dir,
            out_dir,
            services.client(respond_by_item_id({2: 503, 3: None})),
        )
    assert services.confirmations() == []

    late_poll = publications(1, 1, 2)
    data_dir(polls=[*initial_polls, late_poll])
    result_df = relay_stream(spark, input_dir, out_dir, services.client())
    assert collect_sorted_tuples(result_df.drop("account_id", "feed")) == [
        (1, 2, 200, 1, 1),
        (2, 2, 200, 1, 2),
        (3, 1, None, 0, 1),
    ]
    assert services.posted_keys() == [f"publications:{n}" for n in (1, 2, 2, 3)]
    assert services.confirmations() == [{"Ids": [1, 2]}, {"Ids": [1]}]
    assert [row["outcome"] for row in read_rows(out_dir, "quarantined_polls")] == [
        "bad_json"
    ]


def test_stream_resumes_after_last_completed_wave(
    spark, data_dir, services, out_dir, crash_before_writing
):
    input_dir = data_dir(accounts=[account(1)], polls=[publications(1, *range(30))])
    client = services.client(
        respond_by_item_id({7: 500}), max_concurrency=2, wave_depth=5
    )
    with crash_before_writing("receipts", "wave2"):
        relay_stream(spark, input_dir, out_dir, client)
    assert 0 < len(services.posts()) == len(read_rows(out_dir, "receipts")) < 30

    relay_stream(spark, input_dir, out_dir, client)
    assert services.posted_keys() == sorted(f"publications:{n}" for n in range(30))
    assert services.confirmations() == [{"Ids": [n for n in range(30) if n != 7]}]


def test_stream_relays_polls_written_by_feed_scans(
    spark, data_dir, services, tmp_path, out_dir
):
    input_dir = data_dir(accounts=[account(1)])
    landing_dir = str(tmp_path / "landed")
    settings = Settings(read_table(spark, input_dir, "accounts"))
    for ids in ([1], [1, 2]):
        body = json.dumps({"Publicacoes": [{"Id": n} for n in ids]})
        scan_feeds(
            spark,
            input_dir,
            landing_dir,
            services.client(lambda _, body=body: Response(200, body)),
        )
        result_df = relay_stream(
            spark, landing_dir, out_dir, services.client(), settings
        )
    assert collect_sorted_tuples(result_df, "item_id", "servings", "attempts") == [
        (1, 2, 1),
        (2, 1, 1),
    ]


def test_resume_sends_unattempted_records_and_is_idempotent(
    spark, data_dir, services, out_dir
):
    existing_receipt = receipt(
        1, "publications:1", 500, record_id=2, headers={"a": "b"}
    )
    records = [
        record(1, "7", feed="distributions"),
        record(2, {"Id": 1}),
        record(3, {"Id": 1}),
    ]
    input_dir = data_dir(
        accounts=[account(1)], feed_records=records * 2, receipts=[existing_receipt]
    )

    resumed_df = relay_resume(spark, input_dir, out_dir, services.client())
    assert collect_sorted_tuples(resumed_df, "record_id", "seq") == [(1, 3), (3, 2)]
    assert relay_resume(spark, input_dir, out_dir, services.client()).isEmpty()
    assert services.posted_keys() == ["", "publications:1"]
    receipts = sorted(read_rows(out_dir, "receipts"), key=lambda row: row["record_id"])
    assert [row["record_id"] for row in receipts] == [1, 2, 3]
    assert read_rows(input_dir, "receipts")[0].items() <= receipts[1].items()


def test_drain_backlog_resumes_after_crash_and_dead_letters_failures(
    spark, data_dir, services, out_dir, crash_before_writing
):
    def respond_by_attempt(request):
        statuses = {
            2: 422,
            3: 503,
            4: None if request.headers[ATTEMPT_HEADER] == "1" else 201,
        }
        return respond_by_item_id(statuses)(request)

    records = [
        record(n, {"Id": item_id}) for n, item_id in enumerate([1, 2, 3, 4, 4, "5"])
    ]
    existing_receipts = [receipt(1, "publications:1", 200)]
    input_dir = data_dir(
        accounts=[account(1)], feed_records=records, receipts=existing_receipts
    )

    def run_drain(max_attempts):
        client = services.client(respond_by_attempt)
        return drain_backlog(
            spark, input_dir, out_dir, client, None, "drain", max_attempts, 0
        )

    with crash_before_writing("dead_letters"):
        run_drain(2)
    assert collect_sorted_tuples(run_drain(3).drop("account_id", "feed")) == [
        (2, 1, 1, 422, "rejected"),
        (3, 2, 3, 503, "exhausted"),
        (4, 4, 2, 201, "delivered"),
    ]
    assert services.posted_keys() == [f"publications:{n}" for n in (2, 3, 3, 3, 4, 4)]
    assert sorted(row["item_id"] for row in read_rows(out_dir, "dead_letters")) == [
        2,
        3,
    ]


def test_pending_ids_are_acked_oldest_first_and_only_failed_batches_retried(
    spark, data_dir, services, out_dir, at_either_size
):
    ids = [9, 0, 7, 5, 9, 3, "03"]
    receipts = [
        receipt(n, f"publications:{item_id}", 200) for n, item_id in enumerate(ids)
    ]
    input_dir = data_dir(
        accounts=[account(1)],
        receipts=[*receipts, receipt(9, "publications:8", 500)],
        acks=[
            ack(1, {"Ids": [7]}),
            ack(2, {"Ids": [5]}, status=500),
            ack(3, '{"Ids": [3'),
        ],
    )
    client = services.client(
        lambda request: Response(500 if b"[5" in request.body else 200)
    )
    result_df = ack_id_batches(spark, input_dir, out_dir, client, max_ids=2)
    assert collect_sorted_tuples(result_df) == [
        (1, 0, 2, '{"Ids":[9,0]}', 200),
        (1, 1, 2, '{"Ids":[5,3]}', 500),
    ]
    rerun_df = ack_id_batches(spark, input_dir, out_dir, services.client())
    assert collect_sorted_tuples(rerun_df, "payload") == [('{"Ids":[5,3]}',)]


def test_case_is_acked_after_all_its_items_are_accepted(
    spark, data_dir, services, out_dir
):
    posts = [
        ("retried", 1, 500),
        ("retried", 1, 200),
        ("partial", 2, 200),
        ("partial", 3, None),
        ("keyless", None, 200),
        ("keyless", None, 500),
        ("confirmed", 4, 200),
        ("reopened", 5, 200),
        ("", 6, 200),
    ]
    receipts = [
        receipt(
            n,
            key and f"distributions:{key}",
            status,
            feed="distributions",
            case_number=number,
        )
        for n, (number, key, status) in enumerate(posts)
    ]
    acks = [
        ack(n, {"NumeroProcesso": number}, sent_at=at(minutes=6))
        for n, number in enumerate(["confirmed", "reopened"])
    ]
    input_dir = data_dir(accounts=[account(1)], receipts=receipts * 2, acks=acks)
    result_df = ack_case_numbers(spark, input_dir, out_dir, services.client())
    assert collect_sorted_tuples(result_df, "case_number", "receipts") == [
        ("reopened", 1),
        ("retried", 2),
    ]
    assert ack_case_numbers(spark, input_dir, out_dir, services.client()).isEmpty()
    assert services.confirmations() == [
        {"NumeroProcesso": n} for n in ("reopened", "retried")
    ]
