"""Tests for decoding and redacting stored responses. All credentials and corrupt bytes are synthetic."""

import base64
import html
import json
import re
from pathlib import Path
from urllib.parse import quote, quote_plus

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketflow.jobs.fetching import scan_feed_bytes, scan_feeds
from docketflow.jobs.relay import deliver_documents, relay_live
from docketflow.plans import sql
from docketflow.plans.exchanges import ECHOED_SECRETS_SQL, echoed_secrets
from docketflow.sources.http import Response
from docketflow.sources.replies import ResponseBody, Credential, decode_and_redact_body
from tests.helpers import (
    account,
    assert_matches_sql,
    poll,
    read_rows,
    record,
    collect_sorted_tuples,
)

ENVELOPE_KEY = "Publicacoes"
PUBLICATION = {
    "Id": 5000123456,
    "Pasta": 123456,
    "Texto": "prazo juridico de 123456 dias",
}
DISTRIBUTION = {
    "Id": 123456,
    "NumeroProcesso": "0123456-78.2025.8.26.0100",
    "Texto": "juridico",
}

SCALARS = (
    st.none() | st.booleans() | st.integers(0, 120) | st.text('a1"\\/ãn', max_size=5)
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("a1", max_size=2), inner),
    max_leaves=8,
)


def redact_feed(body, password, user="me"):
    return decode_and_redact_body(
        body, {}, Credential.basic(user, password), ENVELOPE_KEY
    )


def provider(sent):
    if sent.url.endswith("/publications"):
        return Response(200, json.dumps([PUBLICATION]))
    return Response(200, json.dumps({"Distribuicoes": [DISTRIBUTION]}))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(VALUES, max_size=4), VALUES, st.text('a1"\\/ãnP[,', min_size=1, max_size=3)
)
def test_redaction_preserves_items_and_valid_json_for_any_password(
    items, sibling_value, password
):
    items_json = json.dumps(items)
    assert redact_feed(items_json, password) == ResponseBody(
        items_json, items_json.encode(), False, False
    )
    redacted = redact_feed(
        json.dumps({"x": sibling_value, ENVELOPE_KEY: items, "y": password}), password
    )
    assert (
        items_json in redacted.text and json.loads(redacted.text)[ENVELOPE_KEY] == items
    )
    assert redacted.masked and json.loads(redacted.text)["y"] == "[secret]"


@pytest.mark.parametrize(
    "served, stored",
    [
        ('{"Message": "wrong: 123456"}', '{"Message": "wrong: [secret]"}'),
        (
            '{"senha": 123456, "Total": 91234567}',
            '{"senha": "[secret]", "Total": 91234567}',
        ),
        ('{"Publicacoes": "wrong: 123456"}', '{"Publicacoes": "wrong: [secret]"}'),
        ('{"Publicacoes": [123456]} 123456', '{"Publicacoes": [123456]} [secret]'),
        ('[{"Id": 123456, "Texto": "cut', '[{"Id": [secret], "Texto": "cut'),
        ("<p>wrong: 123456</p>", "<p>wrong: [secret]</p>"),
        ('[{"Id": 123456, "by": "me:123456"}]', '[{"Id": 123456, "by": "[secret]"}]'),
        ('[123456, "Basic bWU6MTIzNDU2"]', '[123456, "Basic [secret]"]'),
    ],
)
def test_echoed_secret_is_distinguished_from_feed_data_by_position(served, stored):
    assert redact_feed(served, "123456") == ResponseBody(
        stored, stored.encode(), False, True
    )


def test_redaction_never_splits_escape_sequences_or_rewrites_placeholders():
    assert redact_feed(r'["a\nico:pw"]', "pw", user="nico").text == r'["a\nico:pw"]'
    assert redact_feed("me:secret, secret", "secret").text == "[secret], [secret]"
    assert redact_feed('["at 10:30"]', "30", user="").text == '["at 10:30"]'


@pytest.mark.parametrize("echo", [r"a\/ã<", "a%2F%C3%A3%3C", "a/ã&lt;", r"a\/ã<"])
def test_escaped_secret_is_redacted(echo):
    assert (
        redact_feed(f'{{"Message": "{echo}"}}', "a/ã<").text
        == '{"Message": "[secret]"}'
    )


ENCODERS = [
    str,
    html.escape,
    quote,
    quote_plus,
    lambda text: quote(quote_plus(text)),
    lambda text: re.sub("%..", lambda match: match[0].lower(), quote_plus(text)),
    lambda text: json.dumps(text)[1:-1].replace("/", r"\/"),
    lambda text: re.sub("[+<&'ã]", lambda match: rf"\u{ord(match[0]):04X}", text),
    lambda text: html.escape(text, quote=False)
    .encode("ascii", "xmlcharrefreplace")
    .decode(),
    lambda text: repr(text.encode())[2:-1],
    lambda text: text.encode().decode("latin-1"),
]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.sampled_from("aZ7 +/%&<'\"\\ã€𝒜"), st.sampled_from(ENCODERS)),
        max_size=6,
    ),
    st.sampled_from(["utf-8", "utf-8-sig", "utf-16", "utf-16-be", "utf-32", "gb18030"]),
)
def test_secret_with_mixed_character_escaping_is_redacted(char_encoder_pairs, charset):
    password = "p" + "".join(character for character, _ in char_encoder_pairs) + "w"
    escaped_password = (
        "p"
        + "".join(encode(character) for character, encode in char_encoder_pairs)
        + "w"
    )
    headers = {"Content-Type": f"text/html; charset={charset}"}
    body = decode_and_redact_body(
        f"não: {escaped_password}!".encode(charset),
        headers,
        Credential.basic("me", password),
    )
    assert body == ResponseBody(
        "não: [secret]!", "não: [secret]!".encode(charset), False, True
    )


@pytest.mark.parametrize(
    "near_miss", ["P/SS+1", "p/ss+2", "p%2Ess+1", "p/ss 1", "p//ss+1"]
)
def test_text_similar_to_secret_is_not_redacted(near_miss):
    assert not decode_and_redact_body(
        near_miss, {}, Credential.basic("me", "p/ss+1")
    ).masked


@pytest.mark.parametrize("charset", ["utf-8", "utf-16"])
@pytest.mark.parametrize("encode", [str, quote_plus])
@pytest.mark.parametrize(
    "credential, echo, telling",
    [
        (Credential.basic("someone@firm", "pa/ss wõrd"), "someone@firm:pa/ss wõrd", 16),
        (
            Credential.basic("someone@firm", "password"),
            "c29tZW9uZUBmaXJtOnBhc3N3b3Jk",
            22,
        ),
        (Credential.bearer("ab+/" * 6), "ab+/" * 6, 12),
        (
            Credential.bearer("head.claims.made-up-signature"),
            "head.claims.made-up-signature",
            24,
        ),
    ],
)
def test_truncated_credential_is_redacted_from_minimum_prefix_length(
    credential, echo, telling, encode, charset
):
    headers = {"Content-Type": f"text/plain; charset={charset}"}
    for length in range(len(echo) + 1):
        raw_text = f"refused {encode(echo[:length])}… as bad"
        expected = raw_text if length < telling else "refused [secret]… as bad"
        body = decode_and_redact_body(raw_text.encode(charset), headers, credential)
        assert body == ResponseBody(
            expected, expected.encode(charset), False, length >= telling
        )


def test_long_token_is_redacted_regardless_of_truncation_point():
    token = base64.b64encode(bytes(range(256)) * 9).decode()
    credential = Credential.bearer(token)
    assert {credential.masked(f"got {token[:n]}") for n in range(12, 3100, 7)} == {
        "got [secret]"
    }


def test_redacting_truncated_credential_preserves_items():
    raw_text = (
        '{"Publicacoes": [{"Texto": "adv:prazo final"}], "Login": "adv:prazo..."}'
    )
    redacted = redact_feed(raw_text, "prazo2025", user="adv").text
    assert (
        redacted
        == '{"Publicacoes": [{"Texto": "adv:prazo final"}], "Login": "[secret]..."}'
    )


def test_token_in_return_url_is_redacted():
    location = "/Login?ReturnUrl=%2fapi%3ftoken%3dab%252b%252fc%253d"
    assert Credential.bearer("ab+/c=").masked(location).endswith("token%3d[secret]")


def test_password_in_wrong_charset_is_redacted_only_outside_items():
    raw_bytes = '["intimação"]'.encode("latin-1")
    assert redact_feed(raw_bytes, "intimação") == ResponseBody(
        '["intima��o"]', raw_bytes, True, False
    )
    assert redact_feed(raw_bytes[2:], "intimação").content == b'[secret]"]'
    redacted = redact_feed('{"Message": "intimação"}'.encode("latin-1"), "intimação")
    assert redacted.text.encode() == redacted.content == b'{"Message": "[secret]"}'


@pytest.mark.parametrize(
    "content, charset, text, damaged",
    [
        (b"a\xf1\x80\x80\xe1\x80\xc2b\x80c\x80\xbfd", "utf-8", "a???b?c??d", True),
        (b"\xed\xa0\x80\xc0\xaf", "UTF-8", "?????", True),
        (b"\xef\xbf\xbd", "utf-8", "?", False),
        (b"\xe7\x80", "ISO-8859-1", "ç\x80", False),
        (b"a\0b", "utf-16-le", "a?", True),
        (b"\xc3\xa7", "hex", "ç", False),
    ],
)
def test_each_maximal_invalid_subsequence_decodes_to_one_replacement_char(
    content, charset, text, damaged
):
    body = decode_and_redact_body(
        content, {"content-type": f"text/plain; charset={charset}"}, Credential()
    )
    assert body == ResponseBody(text.replace("?", "�"), content, damaged, False)


@pytest.mark.parametrize("password", ["123456", "juridico"])
def test_items_containing_password_are_relayed_unchanged(
    spark, data_dir, services, out_dir, password
):
    client = services.client(
        provider, lambda name: "t0ken" if "TOKEN" in name else password
    )
    result_df = relay_live(spark, data_dir(accounts=[account(1)]), out_dir, client)
    assert collect_sorted_tuples(result_df, "item_id", "confirmed") == [
        (123456, True),
        (5000123456, True),
    ]
    folders_by_description = {
        post["body"]["descricao"]: post["body"]["handlePasta"]
        for post in services.posts()
    }
    assert folders_by_description == {PUBLICATION["Texto"]: 123456, "juridico": None}
    case_ack = {"NumeroProcesso": DISTRIBUTION["NumeroProcesso"]}
    assert services.confirmations() == [{"Ids": [5000123456]}, case_ack]


def test_scan_preserves_feed_body_and_redacts_error_response(
    spark, data_dir, services, out_dir
):
    def reject_distributions(sent):
        if sent.url.endswith("/publications"):
            return provider(sent)
        return Response(401, '["wrong password 123456"]', {"X-Tried": "123456"})

    client = services.client(reject_distributions, secrets=lambda _: "123456")
    result_df = scan_feeds(spark, data_dir(accounts=[account(1)]), out_dir, client)
    assert collect_sorted_tuples(result_df, "status", "failed", "item_count") == [
        (200, False, 1),
        (401, True, 0),
    ]
    successful_poll, failed_poll = sorted(
        read_rows(out_dir, "polls"), key=lambda row: row["status"]
    )
    assert (successful_poll["body"], successful_poll["masked"]) == (
        json.dumps([PUBLICATION]),
        False,
    )
    assert (failed_poll["body"], failed_poll["masked"]) == (
        '["wrong password [secret]"]',
        True,
    )
    assert failed_poll["headers"] == [("X-Tried", "[secret]")]


def test_credential_echoed_in_item_is_never_persisted(
    spark, data_dir, services, out_dir
):
    def echo_auth_header(sent):
        return Response(
            200, json.dumps([{"Id": 1, "Texto": sent.headers["Authorization"]}])
        )

    relay_live(
        spark,
        data_dir(accounts=[account(1)]),
        out_dir,
        services.client(echo_auth_header),
    )
    assert [post["body"]["descricao"] for post in services.posts()] == [
        "Basic [secret]"
    ] * 2
    encoded_credential = base64.b64encode(b"pub1:s3cret-of-PUB_1").decode()
    for table in Path(out_dir).glob("*.parquet"):
        table_text = str(read_rows(out_dir, table.stem))
        assert encoded_credential not in table_text and "s3cret" not in table_text


@pytest.mark.parametrize("password", ["2025", "50", "Processo", "e", '"'])
def test_redaction_preserves_items_in_sample_feeds_containing_password(
    samples, password
):
    with duckdb.connect() as conn:
        conn.read_parquet(str(samples / "sf0.01" / "polls.parquet")).create_view(
            "polls"
        )
        query = f"SELECT body, envelope_key FROM {sql.POLLS} WHERE len(items) > 0"
        feeds = conn.sql(query).fetchall()
    assert sum(password in body for body, _ in feeds) > len(feeds) / 2
    credential = Credential.basic("made-up-user", password)
    for body, key in feeds:
        original = json.loads(body)
        redacted = json.loads(decode_and_redact_body(body, {}, credential, key).text)
        assert (
            redacted == original
            if isinstance(original, list)
            else redacted[key] == original[key]
        )


def test_echoed_secrets_are_reported_by_setting(spark, data_dir, services, out_dir):
    def echo_auth_header(sent):
        auth_header = sent.headers["Authorization"]
        if sent.url == "1/distributions":
            return Response(401, auth_header)
        if sent.url in ("2/publications/confirm", "https://cases2.example/documents"):
            return Response(200, "{}", {"X-Seen": auth_header})
        return provider(sent)

    input_dir = data_dir(accounts=[account(n, provider_url=str(n)) for n in (1, 2, 3)])
    relay_live(spark, input_dir, out_dir, services.client(echo_auth_header))
    report_df = echoed_secrets(spark, out_dir)
    assert collect_sorted_tuples(
        report_df, "account_id", "setting", "masked_replies", "refusals"
    ) == [
        (1, "dist_secret_ref", 1, 1),
        (2, "pub_secret_ref", 1, 0),
        (2, "sink_token_ref", 2, 0),
    ]
    assert_matches_sql(report_df, ECHOED_SECRETS_SQL, out_dir)


def test_echoed_secrets_report_is_empty_for_missing_or_external_logs(spark, data_dir):
    assert echoed_secrets(spark, data_dir(polls=[poll(1, "[secret]")])).collect() == []


def test_scan_stores_raw_bytes_and_keeps_items_despite_decode_errors(
    spark, data_dir, services, out_dir
):
    feed = '[{"Id": 1, "Texto": "ação"}, {"Id": 2, "Texto": "prazo"}, 3]'
    responses = {
        "1/publications": (200, feed.encode(), "utf-8"),
        "1/distributions": (200, feed.encode("latin-1"), "utf-8"),
        "2/publications": (200, feed.encode("latin-1"), "ISO-8859-1"),
        "2/distributions": (500, b"[1] \xff", "utf-8"),
        "3/publications": (200, b"", "utf-8"),
    }

    def respond(sent):
        status, content, charset = responses[sent.url]
        return Response(
            status, content, {"Content-Type": f"application/json; charset={charset}"}
        )

    input_dir = data_dir(accounts=[account(n, provider_url=str(n)) for n in (1, 2, 3)])
    items_df = scan_feed_bytes(spark, input_dir, out_dir, services.client(respond))
    valid_rows = [(0, 1, "ação", False), (1, 2, "prazo", False), (2, None, None, False)]
    corrupt_rows = [(0, 1, "a��o", True), (1, 2, "prazo", True), (2, None, None, True)]
    for _ in range(2):
        assert collect_sorted_tuples(items_df.drop("poll_id")) == sorted(
            valid_rows * 2 + corrupt_rows
        )
    assert len(services.requests()) == 6

    polls_by_url = {
        f"{row['account_id']}/{row['feed']}": row for row in read_rows(out_dir, "polls")
    }
    assert polls_by_url.pop("3/distributions")["error"].startswith("KeyError")
    for url, (status, content, charset) in responses.items():
        stored = [polls_by_url[url][name] for name in ("status", "content", "body")]
        assert stored == [status, content, content.decode(charset, "replace")]


def test_live_relay_delivers_all_items_despite_decode_errors(
    spark, data_dir, services, out_dir
):
    feed = '{"Publicacoes": [{"Id": 1, "Texto": "ação"}, {"Id": 2, "Texto": "prazo"}]}'
    client = services.client(lambda _: Response(200, feed.encode("latin-1")))
    relay_live(spark, data_dir(accounts=[account(1)]), out_dir, client)
    assert {post["body"]["descricao"] for post in services.posts()} == {"a��o", "prazo"}
    assert {row["content"] for row in read_rows(out_dir, "polls")} == {
        feed.encode("latin-1")
    }
    assert read_rows(out_dir, "quarantined_polls") == []


def test_rejection_in_wrong_charset_is_decoded_with_replacement_chars(
    spark, data_dir, services, out_dir
):
    input_dir = data_dir(accounts=[account(1)], feed_records=[record(1, {"Id": 1})])
    client = services.client(
        lambda _: Response(400, "Pasta inválida".encode("latin-1"))
    )
    deliver_documents(spark, input_dir, out_dir, client)
    assert [row["body"] for row in read_rows(out_dir, "rejections")] == [
        "Pasta inv�lida"
    ]
