"""Table jobs must not duplicate or lose data on reruns, late-arriving input or crashes."""

import hashlib
import json
from pathlib import Path

from docketflow.jobs.archives import (
    archive_response_files,
    archive_responses,
    dead_letter_sink,
)
from docketflow.jobs.items import (
    merge_item_store,
    store_feed_records,
    upsert_case_documents,
)
from docketflow.jobs.summaries import delivery_rollup
from docketflow.operators.records import ITEM_KEY_COLUMNS
from docketflow.sources.outputs import KeyedTable, Snapshot
from docketflow.sources.poll_files import load_poll_files
from docketflow.sources.tables import table_path
from docketflow.streaming.polls import stream_feed_health
from tests.helpers import (
    at,
    capture,
    poll,
    read_rows,
    receipt,
    record,
    collect_sorted_tuples,
)


def test_load_poll_files_preserves_data_and_accounts_for_every_line(
    spark, tmp_path, out_dir
):
    polls = [
        poll(1, "", polled_at=at(microseconds=1)),
        poll(2, None, "distributions", status=None),
        poll(3, ' ["ação 📎 "]\r\n', polled_at=at(days=1)),
    ]
    valid_lines = [
        json.dumps(row | {"polled_at": row["polled_at"].isoformat()}) for row in polls
    ]
    # These malformed lines are synthetic.
    malformed_lines = [
        valid_lines[0][:20],
        valid_lines[0][:20],
        valid_lines[0][:-1],
        "",
        "[]",
        '{"poll_id": 4}',
    ]
    malformed_lines += [
        valid_lines[0].replace("200", '"fine"'),
        valid_lines[0].replace("publications", "../x"),
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.jsonl").write_text("\n".join(valid_lines))
    (landing_dir / "b.jsonl").write_text("\n".join([*malformed_lines, valid_lines[2]]))

    for _ in range(2):
        loaded_df = load_poll_files(spark, str(landing_dir), out_dir)
        assert collect_sorted_tuples(loaded_df, *polls[0]) == [
            tuple(row.values()) for row in polls
        ]
        quarantined = read_rows(out_dir, "damaged_lines")
        assert sorted(row["line"] for row in quarantined) == sorted(malformed_lines)
        assert all(row["file_name"].endswith("/b.jsonl") for row in quarantined)
    assert Path(
        table_path(out_dir, "polls"), "feed=publications", "day=2025-03-10"
    ).is_dir()
    report_df = Snapshot(spark, table_path(out_dir, "load_report")).read()
    assert collect_sorted_tuples(report_df, "lines", "polls", "repeats", "damaged") == [
        (12, 3, 1, 8)
    ]
    hourly_health_df = stream_feed_health(spark, out_dir)
    assert collect_sorted_tuples(hourly_health_df, "feed") == [
        ("distributions",),
        ("publications",),
        ("publications",),
    ]


def test_dead_letters_accumulate_without_duplicates(spark, data_dir, out_dir):
    first_batch = [
        receipt(1, None, 500, body=""),
        receipt(2, None, None),
        receipt(3, None, 399),
    ]
    dead_letter_sink(spark, data_dir(receipts=first_batch), out_dir)
    dead_letters_df = dead_letter_sink(
        spark, data_dir(receipts=[*first_batch, receipt(4, None, 400)]), out_dir
    )
    assert collect_sorted_tuples(dead_letters_df, "receipt_id", "body") == [
        (1, ""),
        (4, None),
    ]


def test_captures_and_response_files_are_archived_byte_for_byte(
    spark, data_dir, tmp_path, out_dir
):
    content = bytes(range(256))
    input_dir = data_dir(
        captures=[capture(1, content, file_name="../../cópia (2).html")]
    )
    archive_responses(spark, input_dir, out_dir)
    responses_dir = tmp_path / "loose"
    responses_dir.mkdir()
    (responses_dir / "cópia (2).html").write_bytes(content)
    for _ in range(2):
        archive_df = archive_response_files(
            spark, str(responses_dir), out_dir, account_id=1
        )

    digest = hashlib.sha256(content).hexdigest()
    assert collect_sorted_tuples(
        archive_df, "file_name", "size_bytes", "sha256", "is_latest"
    ) == [
        ("../../cópia (2).html", 256, digest, True),
        ("cópia (2).html", 256, digest, True),
    ]
    assert [row["content"] for row in read_rows(out_dir, "response_archive")] == [
        content
    ] * 2
    assert list(tmp_path.rglob("*.html")) == [responses_dir / "cópia (2).html"]


def test_empty_and_hidden_response_files_are_archived(spark, tmp_path, out_dir):
    names = [
        "a.html",
        "_b 1%.html",
        ".c.html",
        "_d/e.html",
        "_f=g",
        "_metadata",
        "h._COPYING_",
    ]
    files = {name: name.encode() for name in names} | {"empty.html": b"", ".empty": b""}
    for name, content in files.items():
        path = tmp_path / "_saved" / "loose" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    for _ in range(2):
        archive_response_files(spark, str(tmp_path / "_saved" / "loose"), out_dir)
    archive_rows = read_rows(out_dir, "response_archive")
    archived_files = sorted((row["file_name"], row["content"]) for row in archive_rows)
    assert archived_files == sorted(
        (Path(name).name, content) for name, content in files.items()
    )


def test_each_poll_is_stored_once_with_stable_record_ids(spark, data_dir, out_dir):
    initial_df = store_feed_records(
        spark, data_dir(polls=[poll(5, [{"Id": 1}, None])]), out_dir
    )
    (first_id,), (second_id,) = collect_sorted_tuples(initial_df, "record_id")
    assert second_id == first_id + 1
    input_dir = data_dir(polls=[poll(2, [{"Id": 1}])])
    added_df = store_feed_records(spark, input_dir, out_dir)
    assert collect_sorted_tuples(added_df, "poll_id", "item") == [(2, '{"Id": 1}')]
    assert collect_sorted_tuples(initial_df.union(added_df)) == collect_sorted_tuples(
        store_feed_records(spark, input_dir)
    )


def test_item_store_merges_each_poll_once_and_recovers_from_crash(
    spark, data_dir, out_dir, crash_before_writing
):
    def run_merge():
        store_df = merge_item_store(spark, input_dir, out_dir)
        return collect_sorted_tuples(
            store_df, "item_id", "servings", "action", "item_text"
        )

    input_dir = data_dir(
        feed_records=[
            record(5, {"Id": 1, "Texto": "old"}),
            record(6, {"Id": 2, "Texto": "old"}),
        ],
        polls=[poll(9, [{"Id": 2, "Texto": "new"}])],
    )
    assert (
        run_merge() == run_merge() == [(1, 1, "kept", "old"), (2, 2, "updated", "new")]
    )

    data_dir(polls=[poll(1, [{"Id": 2, "Texto": "late and older"}, {"Id": 3}])])
    with crash_before_writing("item_store"):
        run_merge()
    store = KeyedTable(spark, table_path(out_dir, "item_store"), ITEM_KEY_COLUMNS)
    assert collect_sorted_tuples(store.read(), "item_id", "servings") == [
        (1, 1),
        (2, 2),
    ]
    assert run_merge() == [
        (1, 1, "kept", "old"),
        (2, 3, "updated", "new"),
        (3, 1, "inserted", None),
    ]


def test_upsert_case_documents_is_idempotent(spark, odd_dir, out_dir):
    first_run_rows = collect_sorted_tuples(
        upsert_case_documents(spark, odd_dir, out_dir)
    )
    assert (
        collect_sorted_tuples(upsert_case_documents(spark, odd_dir, out_dir))
        == first_run_rows
    )


def test_rerun_overwrites_rollup(spark, data_dir, out_dir):
    for receipt_id in (1, 2):
        input_dir = data_dir(receipts=[receipt(receipt_id, "publications:1", 200)])
        delivery_rollup(spark, input_dir, out_dir)
    rollup_df = spark.read.parquet(table_path(out_dir, "delivery_rollup"))
    assert collect_sorted_tuples(rollup_df, "grain", "requests", "items") == [
        (grain, 2, 1) for grain in ("account", "day", "feed", "total")
    ]
