"""Tests for sending HTTP requests from DataFrame rows. All credentials in this file are fake."""

import base64
import hashlib
import io
import time

import pytest
import requests
from pyspark.sql.functions import lit
from urllib3 import HTTPResponse

from docketflow.jobs.fetching import (
    download_api_descriptions,
    download_to_archive,
    fetch_urls,
    scan_feeds,
)
from docketflow.operators.settings import Settings
from docketflow.plans.api import find_json_key
from docketflow.sources.http import (
    Auth,
    HttpClient,
    NetworkTransport,
    Response,
    request,
)
from tests.helpers import account, at, read_rows, collect_sorted_tuples
from tests.services import made_up_secret


def send(spark, client, auth=None, rows=1, url="https://cases.example/"):
    request_col = request("POST", lit(url), {"A": "b"}, lit('"é"'), auth)
    return client.send(
        spark.range(rows).withColumn("request", request_col), ["id"]
    ).collect()


class EchoAdapter(requests.adapters.HTTPAdapter):
    def send(self, prepared, timeout, **_):
        echo = (
            f"{prepared.method} {prepared.headers['A']} {timeout} ".encode()
            + prepared.body
        )
        headers = {"Content-Type": "text/html", "Set-Cookie": "session=made-up"}
        status = 201
        if prepared.url.endswith("/expired"):
            status, headers = 302, {"Location": "/Login"}
        raw = HTTPResponse(io.BytesIO(echo), headers, status, preload_content=False)
        return self.build_response(prepared, raw)


class EchoTransport(NetworkTransport):
    def open_session(self):
        session = super().open_session()
        session.mount("https://", EchoAdapter())
        return session


def test_network_transport_defaults_to_utf8_and_drops_cookies(spark):
    (row,) = send(spark, HttpClient(EchoTransport()))
    assert (row.status, row.body, row.error) == (201, 'POST b 30 "é"', None)
    assert row.headers == {"Content-Type": "text/html"}


def test_post_does_not_follow_redirects(spark):
    (row,) = send(
        spark, HttpClient(EchoTransport()), url="https://cases.example/expired"
    )
    assert row.status == 302


def test_missing_secret_fails_row_without_failing_job(spark):
    (row,) = send(spark, HttpClient(EchoTransport()), Auth(lit("NO_SUCH_VARIABLE")))
    assert row.status is None
    assert "NO_SUCH_VARIABLE" in row.error


def test_echoed_credentials_are_redacted(spark):
    def echo_auth(req):
        return Response(
            401, req.headers["Authorization"], {"Seen": req.headers["Authorization"]}
        )

    def raise_with_auth(req):
        raise ValueError(req.headers["Authorization"])

    (row,) = send(spark, HttpClient(echo_auth, made_up_secret), Auth(lit("TOKEN")))
    assert (row.body, row.headers) == ("Bearer [secret]", {"Seen": "Bearer [secret]"})
    (row,) = send(
        spark, HttpClient(raise_with_auth, made_up_secret), Auth(lit("PASS"), lit("me"))
    )
    assert row.error == "ValueError: Basic [secret]"


@pytest.mark.parametrize("charset", ["utf-8", "latin-1", "utf-16-le"])
def test_echoed_password_is_redacted_in_text_and_bytes(spark, charset):
    def echo_password(_):
        payload = 'se"nhã se\\"nh\\u00e3 se%22nh%C3%A3 é'.encode(charset)
        return Response(
            401, payload, {"content-type": f"text/plain; charset={charset}"}
        )

    (row,) = send(
        spark,
        HttpClient(echo_password, lambda _: 'se"nhã'),
        Auth(lit("PASS"), lit("me")),
    )
    assert row.body == "[secret] [secret] [secret] é"
    assert row.content == (None if charset == "utf-8" else row.body.encode(charset))


def test_downloads_archive_raw_bytes_and_decoded_text(spark, services, out_dir):
    responses = [
        ("\ufeffação".encode(), "text/html", "\ufeffação"),
        ("ação".encode("latin-1"), 'text/html; charset="ISO-8859-1"', "ação"),
        ("ação".encode("latin-1"), "text/html", None),
        ("ação".encode(), "text/html; charset=no-such-charset", "ação"),
        (b"", "text/html", ""),
    ]

    def handle_request(req):
        content, content_type, _ = responses[int(req.url)]
        return Response(500, content, {"Content-Type": content_type})

    downloads_df = spark.createDataFrame(
        [(n, 1, "../page.html", at(), str(n)) for n in range(6)],
        "capture_id long, account_id long, file_name string, saved_at timestamp_ntz, url string",
    )
    for _ in range(2):
        result_df = download_to_archive(
            downloads_df, out_dir, services.client(handle_request)
        )
        assert collect_sorted_tuples(
            result_df, "capture_id", "status", "size_bytes", "text_chars"
        ) == [
            (0, 500, 9, 5),
            (1, 500, 4, 4),
            (2, 500, 4, None),
            (3, 500, 6, 4),
            (4, 500, 0, 0),
            (5, None, None, None),
        ]
    archive = sorted(
        read_rows(out_dir, "response_archive"), key=lambda row: row["capture_id"]
    )
    expected = [(content, text) for content, _, text in responses for _ in range(2)]
    assert [(row["content"], row["text"]) for row in archive] == expected
    assert [
        row["capture_id"] for row in read_rows(out_dir, "downloads") if row["error"]
    ] == [5, 5]
    assert len(services.requests()) == 12


def test_interrupted_download_resumes(spark, services, out_dir, crash_before_writing):
    urls_df = spark.range(30).selectExpr("id", "string(id) AS url")
    path = f"{out_dir}/pages.parquet"
    client = services.client(max_concurrency=2, wave_depth=5)
    with crash_before_writing("pages", "wave2"):
        fetch_urls(urls_df, "id", path, client)
    assert (
        fetch_urls(urls_df, "id", path, client).count()
        == len(services.requests())
        == 30
    )


def test_each_account_is_polled_at_its_configured_url(
    spark, data_dir, services, out_dir
):
    input_dir = data_dir(
        accounts=[
            account(1, provider_url="https://one.example/v1/"),
            account(2, provider_url="https://two.example"),
            account(3, provider_url=None),
            account(4, provider_url=""),
        ],
        deployments=[
            {"account_id": 1, "pub_poll_path": "/own?all=1", "dist_poll_path": ""}
        ],
    )
    settings = Settings.read(spark, input_dir, {"dist_poll_path": "shared"})
    scan_feeds(spark, input_dir, out_dir, services.client(), settings)
    assert sorted(call["url"] for call in services.requests()) == [
        "https://one.example/v1/own?all=1",
        "https://one.example/v1/shared",
        "https://two.example/publications",
        "https://two.example/shared",
    ]
    errors = {(row["account_id"], row["error"]) for row in read_rows(out_dir, "polls")}
    missing_url_error = "ValueError: the setting provider_url is missing"
    assert errors == {
        (1, None),
        (2, None),
        (3, missing_url_error),
        (4, missing_url_error),
    }


def test_in_flight_requests_respect_max_concurrency(spark, services):
    def respond_slowly(_):
        time.sleep(0.02)
        return Response(200)

    send(
        spark,
        services.client(respond_slowly, max_concurrency=5, threads_per_task=2),
        rows=80,
    )
    calls = services.requests()
    in_flight = [
        sum(other["started"] <= call["started"] < other["ended"] for other in calls)
        for call in calls
    ]
    assert len(calls) == 80
    assert 2 <= max(in_flight) <= 5


@pytest.mark.parametrize("options", [{"max_concurrency": 0}, {"threads_per_task": 0}])
def test_client_rejects_zero_concurrency(options):
    with pytest.raises(ValueError):
        HttpClient(**options)


def test_request_ids_are_unique_and_increase_across_sends(spark):
    client = HttpClient(lambda _: Response(200))
    first_ids, second_ids = (
        {row.request_id for row in send(spark, client, rows=3000)} for _ in range(2)
    )
    assert len(first_ids) == len(second_ids) == 3000
    assert max(first_ids) < min(second_ids)


def test_repeated_actions_do_not_refetch_urls(spark, services, out_dir):
    def handle_request(req):
        return Response(int(req.url.rpartition("/")[2]), "é")

    urls = [
        (n, f"https://site.example/{suffix}")
        for n, suffix in enumerate([200, 200, 404, "down"])
    ]
    urls_df = spark.createDataFrame(urls, "id int, url string")
    fetched_df = fetch_urls(
        urls_df, "id", out_dir, services.client(handle_request), {"Accept": "text/html"}
    )
    digest = hashlib.sha256("é".encode()).hexdigest()
    for _ in range(2):
        assert [row[2:] for row in collect_sorted_tuples(fetched_df)] == [
            (200, "fetched", 2, digest),
            (200, "fetched", 2, digest),
            (404, "http_error", 2, digest),
            (None, "transport_error", None, None),
        ]
    calls = [
        (call["method"], call["headers"], call["timeout"])
        for call in services.requests()
    ]
    assert calls == [("GET", {"Accept": "text/html"}, 30)] * 4


def test_scan_uses_per_feed_credentials_and_reports_auth_failures(
    spark, data_dir, services, out_dir
):
    responses = {
        ("publications", "pub1:s3cret-of-PUB_1"): Response(
            200, '{"Publicacoes": [1, 1]}'
        ),
        ("distributions", "dist1:s3cret-of-DIST_1"): Response(401, "[1]"),
        ("distributions", "dist2:s3cret-of-DIST_2"): Response(200, "{}"),
    }

    def handle_request(req):
        credentials = base64.b64decode(
            req.headers["Authorization"].removeprefix("Basic ")
        ).decode()
        return responses[
            req.url.removeprefix("https://provider.example/api/"), credentials
        ]

    input_dir = data_dir(accounts=[account(1), account(2, pub_secret_ref="")])
    scanned_df = scan_feeds(spark, input_dir, out_dir, services.client(handle_request))
    assert collect_sorted_tuples(scanned_df.drop("poll_id")) == [
        (1, "distributions", 401, True, True, 0),
        (1, "publications", 200, False, False, 2),
        (2, "distributions", 200, False, False, 0),
    ]
    assert len(services.requests()) == len(read_rows(out_dir, "polls")) == 3
    auth_failures = read_rows(out_dir, "refused_accounts")
    assert [(row["account_id"], row["feed"]) for row in auth_failures] == [
        (1, "distributions")
    ]


def test_downloaded_api_descriptions_are_searchable(spark, data_dir, services, out_dir):
    input_dir = data_dir(accounts=[account(1), account(2, sink_url=None)])
    client = services.client(lambda _: Response(200, '{"wanted": 1}'))
    downloaded_df = download_api_descriptions(spark, input_dir, out_dir, client)
    assert collect_sorted_tuples(downloaded_df, "url") == [
        ("https://cases1.example/api/description",)
    ]
    assert collect_sorted_tuples(
        find_json_key(spark, out_dir, "wanted"), "outcome"
    ) == [("found",)]
