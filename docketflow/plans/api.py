"""Queries on the downloaded API descriptions of the case systems."""

from pyspark.sql import DataFrame, SparkSession

from docketflow.operators import api_catalog, api_search
from docketflow.plans import sql
from docketflow.protocol import INSERT_DOCUMENT
from docketflow.sources.tables import read_table, read_tables


def find_json_key(
    spark: SparkSession, data_dir: str, search_term: str = INSERT_DOCUMENT
) -> DataFrame:
    """Find a key containing ``search_term`` in the top two levels of each API description."""
    return api_search.find_json_key(
        read_table(spark, data_dir, "api_docs"), search_term
    )


FIND_JSON_KEY_SQL = f"""
WITH docs AS {sql.API_DOCS},
tops AS (SELECT doc_id, t.id, t.key, t.value FROM docs, {sql.json_members("root")} t),
candidates AS (
    SELECT doc_id, [0, id::BIGINT] AS preference, NULL AS parent_key, key, value FROM tops
    UNION ALL
    SELECT doc_id, [1, -tops.id::BIGINT, c.id::BIGINT], tops.key, c.key, c.value
    FROM tops, {sql.json_members("tops.value")} c),
found AS (
    SELECT * FROM (
        SELECT DISTINCT ON (doc_id) * FROM candidates
        WHERE contains(key, {sql.SEARCH_TERM}) ORDER BY preference)
    WHERE {sql.truthy("value")})
SELECT doc_id,
    CASE WHEN root IS NULL THEN 'error' WHEN key IS NULL THEN 'not_found'
        ELSE 'found' END AS outcome,
    parent_key, key AS matched_key, value::VARCHAR AS value_json
FROM api_docs LEFT JOIN docs USING (doc_id) LEFT JOIN found USING (doc_id)"""


def search_json_deep(
    spark: SparkSession, data_dir: str, search_term: str = INSERT_DOCUMENT
) -> DataFrame:
    """Recursively search each API description's keys and string values for ``search_term``."""
    return api_search.search_json_deep(
        read_table(spark, data_dir, "api_docs"), search_term
    )


SEARCH_JSON_DEEP_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id, '' AS pointer, 0 AS depth, '' AS name, root AS node FROM {sql.API_DOCS}
    UNION ALL
    SELECT doc_id, pointer || '/' || replace(replace(c.key, '~', '~0'), '/', '~1'), depth + 1,
        c.key, c.value
    FROM nodes, json_each(node) c WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT doc_id, pointer, 'key' AS matched_in, depth FROM nodes WHERE contains(name, {sql.SEARCH_TERM})
UNION ALL
SELECT doc_id, pointer, 'value', depth FROM nodes
WHERE contains({sql.string("node")}, {sql.SEARCH_TERM})"""


def api_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each API description into one row per operation."""
    return api_catalog.extract_api_operations(read_table(spark, data_dir, "api_docs"))


API_OPERATIONS_SQL = f"""
SELECT doc_id, p.key AS api_path, m.key AS http_method, account_id,
    {sql.string("m.value -> 'operationId'")} AS operation_id,
    coalesce((m.value -> 'deprecated')::VARCHAR = 'true', false) AS deprecated,
    coalesce(contains(operation_id, {sql.SEARCH_TERM}), false) AS inserts_document
FROM {sql.API_DOCS}, {sql.json_members("root -> 'paths'")} p, {sql.json_members("p.value")} m
WHERE m.type = 'OBJECT' AND m.key IN ('get', 'put', 'post', 'delete', 'options', 'head', 'patch')"""


def api_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operations added, removed or changed between an account's API descriptions."""
    return api_catalog.detect_api_changes(read_table(spark, data_dir, "api_docs"))


API_CHANGES_SQL = f"""
WITH operations AS ({API_OPERATIONS_SQL}),
pairs AS (
    SELECT doc_id, account_id,
        lag(doc_id) OVER (PARTITION BY account_id ORDER BY fetched_at, doc_id) AS previous_doc_id
    FROM {sql.API_DOCS} WHERE json_type(root -> 'paths') = 'OBJECT'
    QUALIFY previous_doc_id IS NOT NULL),
sides AS (
    SELECT pairs.*, o.* EXCLUDE (doc_id, account_id), 'added' AS if_alone
    FROM pairs JOIN operations o ON o.doc_id = pairs.doc_id
    UNION ALL
    SELECT pairs.*, o.* EXCLUDE (doc_id, account_id), 'removed'
    FROM pairs JOIN operations o ON o.doc_id = previous_doc_id)
SELECT doc_id, api_path, http_method, account_id, previous_doc_id,
    if(count(*) = 1, min(if_alone), 'changed') AS change_kind
FROM sides GROUP BY ALL HAVING count(DISTINCT (operation_id, deprecated)) = count(*)"""


def payload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the relay's payload against the insert schema in each API description."""
    return api_catalog.check_payload_schema(read_table(spark, data_dir, "api_docs"))


PAYLOAD_SCHEMA_CHECK_SQL = f"""
WITH sent(field_name, sent_type) AS (VALUES ('descricao', 'string'), ('ativo', 'boolean'),
    ('handlePasta', 'integer'), ('tipoDocumento', 'string'), ('dataDocumento', 'string')),
models AS (
    SELECT doc_id, arg_min(d.value, d.id) AS model
    FROM {sql.API_DOCS}, {sql.json_members("root -> 'definitions'")} d
    WHERE d.type = 'OBJECT' AND contains(d.key, {sql.SEARCH_TERM}) GROUP BY doc_id),
fields AS (
    SELECT doc_id, unnest((SELECT list(field_name) FROM sent)) AS field_name FROM models
    UNION
    SELECT doc_id, {sql.string("entry")}
    FROM (SELECT doc_id, unnest(json_extract(model, '$.required[*]')) AS entry FROM models)),
declared AS (
    SELECT doc_id, p.key AS field_name, {sql.string("p.value -> 'type'")} AS declared_type
    FROM models, {sql.json_members("model -> 'properties'")} p)
SELECT doc_id, field_name, declared_type,
    CASE WHEN sent_type IS NULL THEN 'missing_required'
        WHEN declared.field_name IS NULL THEN 'undeclared'
        WHEN declared_type IS NULL THEN 'unchecked'
        WHEN declared_type = sent_type THEN 'ok' ELSE 'wrong_type' END AS verdict
FROM fields LEFT JOIN sent USING (field_name) LEFT JOIN declared USING (doc_id, field_name)
WHERE field_name IS NOT NULL"""


def api_schema_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve references between API models to list each model's transitive dependencies."""
    return api_catalog.compute_schema_closure(read_table(spark, data_dir, "api_docs"))


def rejections_by_api_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rejection rates across the API versions that each case system was running."""
    tables = read_tables(spark, data_dir, "receipts", "api_docs")
    return api_catalog.rejections_by_api_version(*tables)


REJECTIONS_BY_API_VERSION_SQL = f"""
WITH versions AS (
    SELECT DISTINCT ON (account_id, fetched_at) account_id, fetched_at,
        {sql.string("root -> '$.info.version'")} AS api_version
    FROM {sql.API_DOCS} WHERE api_version IS NOT NULL ORDER BY doc_id DESC)
SELECT r.account_id, api_version, count(*) AS requests, count(*) FILTER (status >= 400) AS rejected,
    rejected / requests AS rejected_share,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {sql.RECEIPTS} r
ASOF LEFT JOIN versions v ON r.account_id = v.account_id AND sent_at >= fetched_at
GROUP BY r.account_id, api_version"""
