"""Tests for CLI job dispatch and option forwarding."""

import pytest

from docketflow import cli
from docketflow.sources.http import Response
from tests.helpers import account, api_doc, read_rows, record
from tests.services import make_secret_resolver

all_but_one_token = make_secret_resolver("TOKEN_2")


def echo_address(request):
    return Response(201, request.url)


@pytest.mark.parametrize(
    "name", ["relay_live", "relay_stream", "load_poll_files", "feed_health"]
)
def test_help_lists_jobs_streams_loaders_and_queries(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert name in capsys.readouterr().out


def test_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["relay_feeds", "--input", "anywhere"])
    assert "--output" in capsys.readouterr().err


def test_query_accepts_parameters_and_writes_output(data_dir, out_dir, capsys):
    in_dir = data_dir(api_docs=[api_doc(1, {"a_wanted_key": 5})])
    cli.main(
        ["find_json_key", "--input", in_dir, "--output", out_dir, "--needle", "wanted"]
    )
    assert "a_wanted_key" in capsys.readouterr().out
    assert [row["value_json"] for row in read_rows(out_dir, "find_json_key")] == ["5"]


def run_job(
    name, in_dir, out_dir, *extra_args, secrets="tests.services:made_up_secret"
):
    options = {
        "--input": in_dir,
        "--output": out_dir,
        "--transport": "tests.test_cli:echo_address",
        "--secrets": secrets,
    }
    cli.main(
        [name, *(arg for option in options.items() for arg in option), *extra_args]
    )


def test_job_uses_shared_settings_and_custom_transport(data_dir, out_dir):
    args = [
        "--set",
        "sink_url=https://cases.example/?a=b",
        "--set",
        "sink_token_ref=TOKEN",
    ]
    run_job(
        "deliver_documents",
        data_dir(feed_records=[record(1, {"Id": 1})]),
        out_dir,
        *args
    )
    assert [row["body"] for row in read_rows(out_dir, "receipts")] == [
        "https://cases.example/?a=b"
    ]


@pytest.mark.parametrize(
    "name", ["skipped_accounts", "deliver_documents", "relay_resume", "drain_backlog"]
)
def test_job_fails_after_writing_skipped_accounts_report(data_dir, out_dir, name):
    records = [record(n, {"Id": n}, account_id=n) for n in (1, 2)]
    in_dir = data_dir(
        accounts=[account(1), account(2)], feed_records=records, receipts=[]
    )
    with pytest.raises(SystemExit, match="left out .*: 1; see .*skipped_accounts"):
        run_job(name, in_dir, out_dir, secrets="tests.test_cli:all_but_one_token")
    (skipped,) = read_rows(out_dir, "skipped_accounts")
    assert (skipped["account_id"], skipped["waiting_items"]) == (2, 1)
    run_job(name, in_dir, out_dir)


def test_stale_skipped_accounts_report_does_not_fail_later_job(data_dir, out_dir):
    in_dir = data_dir(
        accounts=[account(1, pub_user=None)], feed_records=[], receipts=[]
    )
    with pytest.raises(SystemExit):
        run_job("skipped_accounts", in_dir, out_dir)
    run_job("download_api_descriptions", in_dir, out_dir)
