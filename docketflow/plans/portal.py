"""Queries on the recorded requests and responses of the case system's web portal."""

from pyspark.sql import DataFrame, SparkSession

from docketflow.operators import captures, portal
from docketflow.plans import sql
from docketflow.sources.tables import read_table, read_tables


def extract_form_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three hidden state fields from each portal page."""
    return portal.extract_form_fields(read_table(spark, data_dir, "portal_steps"))


def login_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the login request body for each fetched login page, excluding the password."""
    return portal.login_forms(*read_tables(spark, data_dir, "portal_steps", "accounts"))


def resolve_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's path against its base URL."""
    return portal.resolve_urls(read_table(spark, data_dir, "portal_steps"))


def overlay_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge base and per-request headers, with per-request values taking precedence."""
    return portal.merge_headers(read_table(spark, data_dir, "portal_steps"))


OVERLAY_MAPS_SQL = f"""
WITH steps AS {sql.STEPS},
base AS (SELECT run_id, step, unnest(map_entries(base_headers), max_depth := 2) FROM steps),
own AS (SELECT run_id, step, unnest(map_entries(headers), max_depth := 2) FROM steps)
SELECT run_id, step, key AS header_name, if(own.key IS NULL, base.value, own.value) AS header_value,
    CASE WHEN own.key IS NULL THEN 'base' WHEN base.key IS NULL THEN 'own'
        ELSE 'overridden' END AS origin
FROM base FULL JOIN own USING (run_id, step, key)"""


def form_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL-encoded body of each recorded form, preserving field order."""
    return portal.encode_forms(read_table(spark, data_dir, "portal_steps"))


FORM_ENCODE_SQL = f"""
SELECT run_id, step, len(pairs)::INT AS field_count,
    replace(coalesce(array_to_string(pairs, '&'), ''), '%20', '+') AS form_body
FROM (
    SELECT *, [url_encode(coalesce(f.key, '')) || '=' || url_encode(coalesce(f.value, ''))
        FOR f IN form_fields IF f IS NOT NULL] AS pairs
    FROM {sql.STEPS} WHERE form_fields IS NOT NULL)"""


def split_delta_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the portal's partial-page responses into their length-prefixed frames."""
    return portal.split_delta_frames(read_table(spark, data_dir, "portal_steps"))


SPLIT_DELTA_FRAMES_SQL = f"""
WITH RECURSIVE frames AS (
    SELECT run_id, -1 AS pos, 0 AS size, '' AS head, '' AS content, body AS rest
    FROM {sql.STEPS} WHERE step = 'submit' AND body IS NOT NULL
    UNION ALL
    SELECT run_id, pos + 1, n, h, substr(rest, length(h) + 1, n), substr(rest, length(h) + n + 2)
    FROM (
        SELECT *, regexp_extract(rest, '^[0-9]+[|][^|]*[|][^|]*[|]') AS h,
            TRY_CAST(split_part(h, '|', 1) AS INT) AS n
        FROM frames)
    WHERE substr(rest, length(h) + n + 1, 1) = '|'),
whole AS (SELECT run_id FROM frames WHERE pos >= 0 AND rest = '')
SELECT run_id, pos, size AS content_length, split_part(head, '|', 2) AS frame_type,
    split_part(head, '|', 3) AS frame_id, content, false AS malformed
FROM frames SEMI JOIN whole USING (run_id) WHERE pos >= 0
UNION ALL
SELECT run_id, 0, NULL, NULL, NULL, NULL, true
FROM frames ANTI JOIN whole USING (run_id) WHERE pos < 0"""


def classify_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode redirects in partial-page responses to identify expired sessions and errors."""
    return portal.classify_redirects(split_delta_frames(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each portal run by the step, if any, at which it stopped."""
    return portal.run_outcomes(read_table(spark, data_dir, "portal_steps"))


RUN_OUTCOMES_SQL = f"""
WITH steps AS {sql.STEPS}
SELECT run_id,
    CASE WHEN p.step IS NULL THEN 'incomplete' WHEN p.status IS NULL THEN 'crashed'
        WHEN p.status != 200 THEN 'page_failed'
        WHEN l.step IS NULL THEN 'incomplete' WHEN l.status IS NULL THEN 'crashed'
        WHEN l.status != 200 THEN 'login_failed'
        WHEN s.step IS NULL THEN 'incomplete' WHEN s.status IS NULL THEN 'crashed'
        ELSE 'submitted' END AS outcome
FROM (SELECT DISTINCT run_id FROM steps)
LEFT JOIN (SELECT * FROM steps WHERE step = 'page') p USING (run_id)
LEFT JOIN (SELECT * FROM steps WHERE step = 'login') l USING (run_id)
LEFT JOIN (SELECT * FROM steps WHERE step = 'submit') s USING (run_id)"""


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each URL's recorded redirect chain to its final URL."""
    return portal.resolve_redirect_chains(read_table(spark, data_dir, "redirects"))


REDIRECT_CHAINS_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT ON (url) url,
        if(starts_with(next_ref, '/'), regexp_extract(url, '^[^/]+//[^/?#]*'), '')
            || nullif(next_ref, '') AS target
    FROM redirects ORDER BY seen_at DESC, hop_id DESC),
walk AS (
    SELECT url, url AS place, 0 AS steps FROM links
    UNION ALL
    SELECT walk.url, target, steps + 1 FROM walk JOIN links ON links.url = place
    WHERE target IS NOT NULL AND steps <= 30)
SELECT url, if(max(steps) <= 30, 'resolved', 'too_many_redirects') AS outcome,
    if(max(steps) <= 30, arg_max(place, steps), NULL) AS final_url,
    if(max(steps) <= 30, max(steps), NULL) AS hops
FROM walk GROUP BY url"""


def classify_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the content type of each saved response, since its file name does not indicate it."""
    return captures.classify_captures(read_table(spark, data_dir, "captures"))


CLASSIFY_CAPTURES_SQL = r"""
SELECT capture_id, account_id, coalesce(starts_with(hex(content), 'EFBBBF'), false) AS has_bom,
    CASE WHEN content IS NULL THEN 'missing' WHEN octet_length(content) = 0 THEN 'empty'
        WHEN decoded IS NULL THEN 'not_utf8'
        WHEN regexp_matches(decoded, '^[0-9]+[|]') THEN 'frames'
        WHEN json_type(TRY_CAST(decoded AS JSON) -> 'Message') = 'VARCHAR' THEN 'json_error'
        WHEN json_type(TRY_CAST(decoded AS JSON)) IN ('OBJECT', 'ARRAY') THEN 'json'
        WHEN regexp_matches(decoded, '^[ \t\r\n]*<') THEN 'html'
        ELSE 'text' END AS content_kind
FROM (SELECT *, regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS decoded FROM captures)"""
