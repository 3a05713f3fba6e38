"""Tests for the portal response and API spec reports, using hand-computed expected results.

The malformed responses are synthetic test data.
"""

from docketflow.plans import api, portal
from docketflow.protocol import INSERT_DOCUMENT
from tests.helpers import api_doc, capture, step, collect_sorted_tuples


def test_request_header_overrides_base_header_even_if_null(spark, data_dir):
    steps = [
        step(
            1, "page", base_headers={"A": "1", "B": "2"}, headers={"B": None, "a": ""}
        ),
        step(2, "page", headers={"C": "3"}),
        step(3, "page"),
    ]
    assert collect_sorted_tuples(
        portal.overlay_maps(spark, data_dir(portal_steps=steps * 2)).drop("step")
    ) == [
        (1, "A", "1", "base"),
        (1, "B", None, "overridden"),
        (1, "a", "", "own"),
        (2, "C", "3", "own"),
    ]


def test_frames_are_split_by_length_and_any_parse_error_invalidates_body(
    spark, data_dir
):
    valid_body = "3|t|i|a|📎|0||||"
    bodies = [valid_body, f"{valid_body} ", valid_body[:-1], "2|t|i|abc|", "", None]
    steps = [step(n, "submit", body=body) for n, body in enumerate(bodies)]
    input_dir = data_dir(
        portal_steps=[*steps, *steps, step(9, "page", body=valid_body)]
    )
    assert collect_sorted_tuples(portal.split_delta_frames(spark, input_dir)) == [
        (0, 0, 3, "t", "i", "a|📎", False),
        (0, 1, 0, "", "", "", False),
        *((n, 0, None, None, None, None, True) for n in (1, 2, 3, 4)),
    ]


def test_captures_are_classified_by_raw_bytes(spark, data_dir):
    bom = b"\xef\xbb\xbf"
    cases = [
        (None, False, "missing"),
        (b"", False, "empty"),
        (bom + b"\xe7", True, "not_utf8"),
        (bom + b"12|cut", True, "frames"),
        (b'{"Message": ""}', False, "json_error"),
        (b'{"Message": 1}', False, "json"),
        (b"[]", False, "json"),
        (b" \t\r\n<p", False, "html"),
        (b"12", False, "text"),
        (bom * 2 + b"<p", True, "text"),
    ]
    input_dir = data_dir(captures=[capture(n, case[0]) for n, case in enumerate(cases)])
    expected = [(n, 1, *case[1:]) for n, case in enumerate(cases)]
    assert collect_sorted_tuples(portal.classify_captures(spark, input_dir)) == expected


def test_deep_search_returns_json_pointers_to_keys_and_values_at_any_depth(
    spark, data_dir
):
    body = {"a/b~": [0, {"x1": "x2"}], "x3": {"X": "X", "deeper": "ax"}}
    docs = [api_doc(1, body), api_doc(2, body, status=404), api_doc(3, [body])]
    assert collect_sorted_tuples(
        api.search_json_deep(spark, data_dir(api_docs=docs), "x")
    ) == [
        (1, "/a~1b~0/1/x1", "key", 3),
        (1, "/a~1b~0/1/x1", "value", 3),
        (1, "/x3", "key", 1),
        (1, "/x3/deeper", "value", 2),
    ]


def test_api_operations_include_only_objects_under_lowercase_http_methods(
    spark, data_dir
):
    methods = {
        "post": {"operationId": f"v2_{INSERT_DOCUMENT}", "deprecated": True},
        "get": {"operationId": 5, "deprecated": "true"},
        "PUT": {},
        "head": [],
        "parameters": {},
    }
    body = {"paths": {"/a": methods, "/b": 1}}
    input_dir = data_dir(api_docs=[api_doc(1, body), api_doc(2, body, status=None)])
    assert collect_sorted_tuples(api.api_operations(spark, input_dir)) == [
        (1, "/a", "get", 1, None, False, False),
        (1, "/a", "post", 1, f"v2_{INSERT_DOCUMENT}", True, True),
    ]


def test_payload_schema_is_checked_against_first_matching_model(spark, data_dir):
    model = {
        "required": ["extra", "extra", "ativo", 7],
        "properties": {
            "descricao": {"type": "string"},
            "ativo": {"type": "Boolean"},
            "handlePasta": {"$ref": "#/definitions/Id"},
            "tipoDocumento": None,
            "extra": {"type": "number"},
        },
    }
    models = {
        INSERT_DOCUMENT: [],
        f"z{INSERT_DOCUMENT}": model,
        f"a{INSERT_DOCUMENT}": {},
    }
    input_dir = data_dir(api_docs=[api_doc(1, {"definitions": models}), api_doc(2, {})])
    assert collect_sorted_tuples(api.payload_schema_check(spark, input_dir)) == [
        (1, "ativo", "Boolean", "wrong_type"),
        (1, "dataDocumento", None, "undeclared"),
        (1, "descricao", "string", "ok"),
        (1, "extra", "number", "missing_required"),
        (1, "handlePasta", None, "unchecked"),
        (1, "tipoDocumento", None, "unchecked"),
    ]
