"""DuckDB SQL fragments shared by the SQL versions of the queries."""

from docketflow.protocol import INSERT_DOCUMENT


def integer(value: str) -> str:
    """Build SQL that returns a JSON value if it is a 64-bit integer, else null."""
    is_integer = f"json_type({value}) IN ('BIGINT', 'UBIGINT')"
    return f"(CASE WHEN {is_integer} THEN TRY_CAST(({value}) ->> '$' AS BIGINT) END)"


def string(value: str) -> str:
    """Build SQL that returns a JSON value if it is a string, else null."""
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END)"


def kind(value: str) -> str:
    """Build SQL that returns the type name of a JSON value."""
    return f"""(CASE WHEN json_type({value}) = 'VARCHAR' THEN 'string'
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type({value})) END)"""


def truthy(value: str) -> str:
    """Build SQL that checks that a JSON value is present and not null, false, zero or empty."""
    return f"""coalesce(CASE WHEN {kind(value)} = 'number' THEN TRY_CAST({value} AS DOUBLE) != 0
        ELSE json({value})::VARCHAR NOT IN ('null', 'false', '""', '[]', '{{}}') END, false)"""


def json_members(value: str) -> str:
    """Build SQL that explodes a JSON object into ``key``, ``value``, ``type``, ``id`` (order)."""
    return f"json_each(CASE WHEN json_type({value}) = 'OBJECT' THEN {value} END)"


def case_digits(text: str) -> str:
    """Build SQL that returns the digits of a case number if there are exactly 20, else null."""
    digits = f"regexp_replace({text}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({digits}) = 20 THEN {digits} END)"


SEARCH_TERM = f"'{INSERT_DOCUMENT}'"
ACCEPTED = "status BETWEEN 200 AND 299"
FETCHED = "status NOT BETWEEN 400 AND 599"
DOCUMENT_TYPE = "if(feed = 'publications', 'Publicacao', 'Distribuicao')"
POST_OUTCOME = """CASE WHEN status IS NULL THEN 'transport_error'
    WHEN status >= 400 THEN 'rejected' ELSE 'delivered' END"""

_ITEM_MEMBERS = f"""
    {integer("item -> 'Id'")} AS item_id,
    feed || ':' || item_id AS item_key,
    {string("item -> 'NumeroProcesso'")} AS case_number,
    {case_digits("case_number")} AS case_digits,
    {integer("item -> 'Pasta'")} AS folder_id,
    {string("item -> 'Texto'")} AS item_text,
    {string("item -> 'Data'")} AS item_date,
    coalesce(item_date >= '0001' AND item_date
        = strftime(try_strptime(item_date, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S'), false)
        AS real_date"""

RECEIPTS = "(SELECT DISTINCT ON (receipt_id) * FROM receipts)"
STEPS = "(SELECT DISTINCT ON (run_id, step) * FROM portal_steps)"

POLLS = f"""(
    SELECT *,
        CASE WHEN {FETCHED} THEN TRY_CAST(body AS JSON) END AS root,
        CASE WHEN json_type(root) = 'ARRAY' THEN root ELSE root -> envelope_key END AS carried,
        coalesce(json_extract(carried, '$[*]'), []) AS items
    FROM (SELECT DISTINCT * FROM polls))"""

POLL_ITEMS = f"""(
    SELECT *, {_ITEM_MEMBERS}
    FROM (
        SELECT poll_id, run_id, account_id, feed, polled_at,
            unnest(range(len(items)))::INT AS pos, unnest(items) AS item
        FROM {POLLS}))"""

RECORDS = f"""(
    SELECT *, {_ITEM_MEMBERS}
    FROM (SELECT DISTINCT * REPLACE (TRY_CAST(item AS JSON) AS item) FROM feed_records))"""

CONFIRMED_KEYS = f"""(
    SELECT ack_id, account_id, feed, sent_at,
        if(feed = 'publications', {integer("named")}::VARCHAR, {string("named")}) AS ack_key
    FROM (
        SELECT *, unnest(if(feed = 'publications',
            json_extract(TRY_CAST(payload AS JSON), '$.Ids[*]'),
            [TRY_CAST(payload AS JSON) -> 'NumeroProcesso'])) AS named
        FROM acks WHERE {ACCEPTED})
    WHERE ack_key != '')"""

API_DOCS = f"""(
    SELECT *, TRY_CAST(body AS JSON) AS root FROM api_docs
    WHERE {FETCHED} AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT')"""
