"""Tests for the receipt and delivery progress reports, using hand-computed expected results."""

import hashlib

from docketflow.plans import deliveries, progress
from tests.helpers import (
    ack,
    at,
    case_document,
    poll,
    receipt,
    record,
    collect_sorted_tuples,
)


def test_status_400_and_above_is_classified_as_rejected(spark, data_dir):
    rows = [
        receipt(n, None, status) for n, status in enumerate([None, 200, 399, 400, 600])
    ]
    classified_df = deliveries.classify_receipts(spark, data_dir(receipts=rows * 2))
    assert collect_sorted_tuples(classified_df, "status", "outcome") == [
        (None, "transport_error"),
        (200, "delivered"),
        (399, "delivered"),
        (400, "rejected"),
        (600, "rejected"),
    ]


def test_error_message_requires_string_message_field_in_valid_json(spark, data_dir):
    # The truncated body is synthetic test data.
    bodies = [
        '{"Message":" \\u00e9"}',
        '{"Message":" é"}',
        '{"Message":""}',
        '{"message":"x"}',
    ]
    bodies += ['{"Message":5}', '{"Message":"cut', None]
    rows = [
        receipt(n, None, 400, body=body, account_id=n % 2)
        for n, body in enumerate(bodies)
    ]
    input_dir = data_dir(receipts=[*rows, *rows, receipt(9, None, 399, body=bodies[0])])
    assert collect_sorted_tuples(deliveries.error_messages(spark, input_dir)) == [
        (400, None, 4, 2, at(minutes=3), at(minutes=6)),
        (400, "", 1, 1, at(minutes=2), at(minutes=2)),
        (400, " é", 2, 2, at(), at(minutes=1)),
    ]


def test_frequent_case_threshold_is_one_per_thousand_posts_with_case_number(
    spark, data_dir
):
    case_numbers = ["busy"] * 1997 + ["just"] * 2 + ["just "] + ["", None] * 50
    rows = [
        receipt(n, None, 200, case_number=number)
        for n, number in enumerate(case_numbers)
    ]
    input_dir = data_dir(receipts=rows * 2)
    assert collect_sorted_tuples(deliveries.frequent_cases(spark, input_dir)) == [
        ("busy", 1997),
        ("just", 2),
    ]


def test_audit_sample_selects_twenty_lowest_hashes_per_stratum(spark, data_dir):
    rows = [*(receipt(n, None, 200) for n in range(30)), receipt(30, None, None)]
    expected_ids = sorted(
        range(30), key=lambda n: hashlib.sha256(b"%d" % n).hexdigest()
    )[:20]
    sample_df = deliveries.audit_sample(spark, data_dir(receipts=rows * 2))
    assert collect_sorted_tuples(
        sample_df, "status", "sample_rank", "receipt_id", "stratum_size", "weight"
    ) == [
        (None, 1, 30, 1, 1.0),
        *(
            (200, rank, receipt_id, 30, 1.5)
            for rank, receipt_id in enumerate(expected_ids, 1)
        ),
    ]


def test_reconciliation_allows_at_most_one_document_per_unanswered_post(
    spark, data_dir
):
    posts = zip("abbcddeee", [302, 200, 299, 200, 200, None, 200, None, 500])
    receipts = [receipt(n, key, status) for n, (key, status) in enumerate(posts)]
    documents = [case_document(n, key) for n, key in enumerate([*"bcddeeef", None])]
    input_dir = data_dir(receipts=receipts * 2, case_documents=documents)
    assert collect_sorted_tuples(
        deliveries.reconcile_documents(spark, input_dir).drop("account_id")
    ) == [
        ("a", 0, 0, 0, "matched"),
        ("b", 2, 0, 1, "missing"),
        ("c", 1, 0, 1, "matched"),
        ("d", 1, 1, 2, "stored_unanswered"),
        ("e", 1, 1, 3, "unexplained"),
        ("f", 0, 0, 1, "unexplained"),
    ]


def test_record_stays_pending_without_2xx_from_same_account(spark, data_dir):
    input_dir = data_dir(
        feed_records=[
            record(n, {"Id": item_id}) for n, item_id in enumerate([1, 2, 2, 3, "1"])
        ]
        * 2,
        receipts=[
            receipt(7, "publications:1", 299),
            receipt(8, "publications:2", 300),
            receipt(9, "publications:3", 200, account_id=2),
            receipt(4, None, 200),
        ],
    )
    assert collect_sorted_tuples(
        progress.pending_records(spark, input_dir), "record_id", "item_key"
    ) == [
        (1, "publications:2"),
        (2, "publications:2"),
        (3, "publications:3"),
        (4, None),
    ]


def test_run_is_stopped_if_any_record_was_neither_attempted_nor_skipped(
    spark, data_dir
):
    run_ids = [1, 1, 1, 2, 2, 3]
    input_dir = data_dir(
        feed_records=[record(n, {}, run_id=run_id) for n, run_id in enumerate(run_ids)]
        * 2,
        receipts=[
            receipt(0, None, 500),
            receipt(9, None, None, record_id=0),
            receipt(3, "k", 200),
        ],
        skipped_records=[{"record_id": 4, "reason": "no_id"}],
    )
    assert collect_sorted_tuples(progress.stopped_runs(spark, input_dir)) == [
        (1, 1, at(), at(minutes=9), 3, 2),
        (3, 1, at(minutes=5), None, 1, 1),
    ]


def distribution(record_id, item_id, case_number):
    return record(
        record_id, {"Id": item_id, "NumeroProcesso": case_number}, feed="distributions"
    )


def test_delivery_funnel_includes_acks_of_unaccepted_items(spark, data_dir):
    publications = [
        record(n, {"Id": item_id}) for n, item_id in enumerate([1, 1, 2, 3, 4, "5"])
    ]
    input_dir = data_dir(
        feed_records=[
            *publications,
            distribution(7, 1, "old"),
            distribution(8, 1, "new"),
        ],
        receipts=[
            receipt(n, f"publications:{n}", s)
            for n, s in [(1, 200), (2, 200), (3, 302)]
        ],
        acks=[
            ack(1, {"Ids": [1, 3, "4"]}),
            ack(2, {"Ids": [2]}, status=500),
            ack(3, {"NumeroProcesso": "old"}),
        ],
    )
    assert collect_sorted_tuples(progress.delivery_funnel(spark, input_dir)) == [
        (1, "distributions", 1, 0, 0, 1, 0),
        (1, "publications", 4, 3, 2, 2, 1),
    ]


def test_finds_polled_items_served_after_ack_even_with_new_case_number(spark, data_dir):
    input_dir = data_dir(
        feed_records=[
            *(record(n, {"Id": n}) for n in (1, 2, 3)),
            distribution(4, 1, "old"),
            distribution(5, 2, "other"),
        ],
        polls=[
            poll(20, [{"Id": n} for n in (1, 2, 3)]),
            poll(
                21,
                [{"Id": n, "NumeroProcesso": "new"} for n in (1, 2)],
                "distributions",
            ),
        ],
        acks=[
            ack(1, {"Ids": [1, 2]}),
            ack(20, {"Ids": [3]}),
            ack(6, {"NumeroProcesso": "old"}),
            ack(7, {"NumeroProcesso": "new"}),
        ],
    )
    assert collect_sorted_tuples(progress.served_after_ack(spark, input_dir)) == [
        (1, "distributions", 1, "old", at(minutes=4), at(minutes=6), at(minutes=21)),
        (1, "publications", 1, "1", at(minutes=1), at(minutes=1), at(minutes=20)),
    ]
