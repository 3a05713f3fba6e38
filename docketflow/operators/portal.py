"""Analysis of the HTTP exchanges recorded in portal runs: login page, login and job submission."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_size,
    bool_or,
    col,
    concat,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    map_contains_key,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from docketflow import protocol
from docketflow.functions import urls
from docketflow.functions.columns import case_when, array_find_first, coalesce_false
from docketflow.functions.frames import (
    ERROR_FRAME,
    REDIRECT_FRAME,
    parse_frames,
    classify_redirect,
)
from docketflow.functions.maps import merge_maps
from docketflow.functions.markup import extract_input_values
from docketflow.functions.statuses import is_rejected
from docketflow.operators.graphs import follow_chains
from docketflow.operators.joins import join_lookup

STEP_KEY_COLUMNS = ["run_id", "step"]

_STEP_NAMES = ("page", "login", "submit")


def deduplicate_steps(steps: DataFrame) -> DataFrame:
    """Return one row per run and step."""
    return steps.dropDuplicates(STEP_KEY_COLUMNS)


def extract_form_fields(
    steps: DataFrame, input_ids: Mapping[str, str] = protocol.STATE_INPUTS
) -> DataFrame:
    """Extract each page's hidden form fields; ``input_ids`` maps column names to HTML input ids."""
    pages = deduplicate_steps(steps.filter("step IN ('page', 'login')"))
    return _with_input_values(pages, input_ids).select(*STEP_KEY_COLUMNS, *input_ids)


def login_forms(steps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the login form body, with an empty password, for each login page with status 200."""
    pages = deduplicate_steps(steps.filter("step = 'page' AND status = 200"))
    form_states = _with_input_values(pages, protocol.STATE_INPUTS)
    fields = {
        "__EVENTTARGET": protocol.LOGIN_BUTTON,
        "__EVENTARGUMENT": "",
        **{input_id: col(name) for name, input_id in protocol.STATE_INPUTS.items()},
        protocol.LOGIN_USER_FIELD: col("portal_user"),
        protocol.LOGIN_PASSWORD_FIELD: "",
    }
    pairs = [
        urls.encode_form_pair(lit(name), lit(value)) for name, value in fields.items()
    ]
    return join_lookup(
        form_states, accounts.select("account_id", "portal_user"), ["account_id"]
    ).select("run_id", "account_id", concat_ws("&", *pairs).alias("form_body"))


def merge_headers(steps: DataFrame) -> DataFrame:
    """Return one row per request header, with its origin: ``base``, ``own`` or ``overridden``."""
    header_name = col("header_name")
    in_base = coalesce_false(map_contains_key("base_headers", header_name))
    in_request = coalesce_false(map_contains_key("headers", header_name))
    origin = case_when([(~in_request, "base"), (~in_base, "own")], "overridden")
    merged = explode(merge_maps("base_headers", "headers")).alias(
        "header_name", "header_value"
    )
    return (
        deduplicate_steps(steps)
        .select("*", merged)
        .select(
            *STEP_KEY_COLUMNS, "header_name", "header_value", origin.alias("origin")
        )
    )


def encode_forms(steps: DataFrame) -> DataFrame:
    """Build the URL-encoded body of each recorded form."""
    pairs = array_compact("form_fields")
    return deduplicate_steps(steps.filter("form_fields IS NOT NULL")).select(
        *STEP_KEY_COLUMNS,
        array_size(pairs).alias("field_count"),
        urls.form_body(pairs).alias("form_body"),
    )


def resolve_urls(steps: DataFrame) -> DataFrame:
    """Resolve the absolute URL of each request."""
    requests = steps.select(*STEP_KEY_COLUMNS, "base_url", "url_ref").distinct()
    return requests.select(
        *STEP_KEY_COLUMNS, urls.resolve_url("base_url", "url_ref").alias("url")
    )


def split_delta_frames(steps: DataFrame) -> DataFrame:
    """Explode submit responses into frames; an unparsable response yields one ``malformed`` row."""
    return (
        deduplicate_steps(steps.filter("step = 'submit' AND body IS NOT NULL"))
        .select("run_id", posexplode_outer(parse_frames("body")).alias("pos", "frame"))
        .selectExpr(
            "run_id", "coalesce(pos, 0) AS pos", "frame.*", "frame IS NULL AS malformed"
        )
    )


def classify_redirects(frames: DataFrame) -> DataFrame:
    """Decode and classify :func:`split_delta_frames` redirects as expired login, error or other."""
    target = col("target")

    def get_param_for_kind(kind: str, name: str) -> Column:
        return when(col("kind") == kind, urls.get_query_parameter(target, name))

    return (
        frames.filter(col("frame_type") == REDIRECT_FRAME)
        .select("run_id", "pos", urls.form_unescape(col("content")).alias("target"))
        .withColumn("kind", classify_redirect(target, "other"))
        .withColumn("return_url", get_param_for_kind("login_required", "ReturnUrl"))
        .withColumn(
            "exception_id", get_param_for_kind("server_error", "ExceptionIdentifier")
        )
    )


def run_outcomes(steps: DataFrame) -> DataFrame:
    """Return each run's outcome; ``submitted`` only means that its last request got a response.

    The first failing step determines the outcome: ``incomplete`` if it was not recorded,
    ``crashed`` if it got no response, and ``page_failed`` or ``login_failed`` if that step's status
    is not 200.
    """
    return steps.groupBy("run_id").agg(_run_outcome().alias("outcome"))


def classify_runs(steps: DataFrame) -> DataFrame:
    """Return :func:`run_outcomes` plus a ``verdict`` parsed from each submitted run's response.

    The portal returns 200 even when it rejects the job, so the response frames must be inspected.
    """
    frames = parse_frames(when(col("step") == "submit", col("body")))
    redirect = array_find_first(
        "frames", lambda frame: frame["frame_type"] == REDIRECT_FRAME
    )
    verdict = case_when(
        [
            (col("step") != "submit", None),
            (is_rejected(), "http_error"),
            (isnull("frames"), "malformed"),
            (array_contains("frames.frame_type", ERROR_FRAME), "server_error"),
            (isnull(redirect), "accepted"),
        ],
        classify_redirect(urls.form_unescape(redirect["content"]), "redirected"),
    )
    return (
        steps.withColumn("frames", frames)
        .withColumn("verdict", verdict)
        .groupBy("run_id")
        .agg(_run_outcome().alias("outcome"), F.max("verdict").alias("verdict"))
        .withColumn("verdict", when(col("outcome") == "submitted", col("verdict")))
    )


def resolve_redirect_chains(redirects: DataFrame, max_hops: int = 30) -> DataFrame:
    """Resolve each URL to its final destination, following the latest redirect seen at each hop."""
    location = col("next_ref")
    target = case_when(
        [
            (location.startswith("/"), concat(urls.origin("url"), location)),
            (location != "", location),
        ]
    )
    edges = (
        redirects.groupBy("url")
        .agg(max_by(location, struct("seen_at", "hop_id")).alias("next_ref"))
        .select(col("url").alias("node"), target.alias("next"))
    )
    return follow_chains(edges, max_hops).selectExpr(
        "node AS url",
        "if(hops IS NULL, 'too_many_redirects', 'resolved') AS outcome",
        "end AS final_url",
        "hops",
    )


def _with_input_values(pages: DataFrame, input_ids: Mapping[str, str]) -> DataFrame:
    parsed = pages.withColumn(
        "values", extract_input_values("body", list(input_ids.values()))
    )
    return parsed.withColumns(
        {name: get("values", i) for i, name in enumerate(input_ids)}
    )


def _run_outcome() -> Column:
    """Build an aggregate expression that derives a run's outcome from its first failing step."""
    failure_cases = []
    for step in _STEP_NAMES:
        is_step = col("step") == step
        status = F.max(when(is_step, col("status")))
        failure_cases += [
            (~bool_or(is_step), "incomplete"),
            (isnull(status), "crashed"),
        ]
        if step != "submit":
            failure_cases.append((status != 200, f"{step}_failed"))
    return case_when(failure_cases, "submitted")
