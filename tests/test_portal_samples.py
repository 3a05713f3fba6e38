"""Tests that portal queries match pure-Python reference implementations on the sample tables."""

import html
import re
from urllib.parse import parse_qsl, unquote_plus

import pytest

from docketflow.jobs.portal import portal_job_runs
from docketflow.plans import portal
from docketflow.protocol import LOGIN_USER_FIELD, STATE_INPUTS
from tests.helpers import read_rows, collect_sorted_tuples

KIND_BY_PATH = {"/Login": "login_required", "/PrivateError.aspx": "server_error"}


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def steps(folder):
    return {
        (row["run_id"], row["step"]): row for row in read_rows(folder, "portal_steps")
    }


def extract_page_state(page):
    stripped_html = re.sub(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>", "", page or "")
    values = {}
    for tag in re.findall(
        r"""(?i)<input\b((?:"[^"]*"|'[^']*'|[^>])*)>""", stripped_html
    ):
        matches = re.findall(
            r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""", tag
        )
        attributes = {
            name.lower(): html.unescape("".join(value)) for name, *value in matches
        }
        values.setdefault(attributes.get("id"), attributes.get("value", ""))
    return [values.get(input_id, "") for input_id in STATE_INPUTS.values()]


def parse_frames(body):
    frames = []
    while body:
        *header, rest = body.split("|", 3)
        if (
            len(header) < 3
            or not header[0].isdecimal()
            or rest[int(header[0]) :][:1] != "|"
        ):
            return []
        frames.append((header[1], rest[: int(header[0])]))
        body = rest[int(header[0]) + 1 :]
    return frames


def url_decode(text):
    return unquote_plus(text) if re.fullmatch("([^%]|%[0-9a-fA-F]{2})*", text) else None


def get_query_parameter(url, name):
    query = url.partition("?")[2].partition("#")[0]
    values = [
        part.partition("=")[2]
        for part in query.split("&")
        if part.startswith(f"{name}=")
    ]
    return url_decode(values[0]) if values else None


def classify_content(content, default):
    return KIND_BY_PATH.get((url_decode(content) or "").partition("?")[0], default)


def test_hidden_form_fields_match_reference(spark, folder, steps):
    pages = {key: row["body"] for key, row in steps.items() if row["step"] != "submit"}
    expected = sorted((*key, *extract_page_state(page)) for key, page in pages.items())
    assert collect_sorted_tuples(portal.extract_form_fields(spark, folder)) == expected


def test_login_forms_encode_page_state_and_username(spark, folder, steps):
    users = {
        row["account_id"]: row["portal_user"] for row in read_rows(folder, "accounts")
    }
    forms = dict(
        collect_sorted_tuples(portal.login_forms(spark, folder), "run_id", "form_body")
    )
    pages = [
        row for row in steps.values() if (row["step"], row["status"]) == ("page", 200)
    ]
    assert len(forms) == len(pages)
    for page in pages:
        form = dict(parse_qsl(forms[page["run_id"]], keep_blank_values=True))
        assert [form[name] for name in STATE_INPUTS.values()] == extract_page_state(
            page["body"]
        )
        assert form[LOGIN_USER_FIELD] == (users.get(page["account_id"]) or "")


def test_redirect_classification_matches_reference(spark, folder, steps):
    expected = []
    for (run_id, step), row in sorted(steps.items()):
        for pos, (frame_type, content) in enumerate(parse_frames(row["body"])):
            if (step, frame_type) == ("submit", "pageRedirect"):
                target = url_decode(content)
                kind = classify_content(content, "other")
                return_url = (
                    get_query_parameter(target, "ReturnUrl")
                    if kind == "login_required"
                    else None
                )
                exception_id = (
                    get_query_parameter(target, "ExceptionIdentifier")
                    if kind == "server_error"
                    else None
                )
                expected.append((run_id, pos, target, kind, return_url, exception_id))
    assert collect_sorted_tuples(portal.classify_redirects(spark, folder)) == expected


def test_submission_verdicts_match_reference(spark, folder, steps):
    def classify_submission(submit_step):
        frames = parse_frames(submit_step["body"])
        if submit_step["status"] >= 400:
            return "http_error"
        if not frames:
            return "malformed"
        if "error" in dict(frames):
            return "server_error"
        redirects = [
            content for frame_type, content in frames if frame_type == "pageRedirect"
        ]
        return classify_content(redirects[0], "redirected") if redirects else "accepted"

    assert collect_sorted_tuples(portal_job_runs(spark, folder)) == [
        (
            run_id,
            outcome,
            (
                classify_submission(steps[run_id, "submit"])
                if outcome == "submitted"
                else None
            ),
        )
        for run_id, outcome in collect_sorted_tuples(portal.run_outcomes(spark, folder))
    ]
