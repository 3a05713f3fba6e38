"""Jobs that maintain item tables: records, validation results, state, history and documents."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from docketflow.operators import documents, history, repairs
from docketflow.operators.envelopes import (
    deduplicate_polls,
    filter_failed_polls,
    filter_item_rows,
    explode_polls_outer,
)
from docketflow.operators.joins import join_lookup
from docketflow.operators.records import ITEM_KEY_COLUMNS, polls_to_records
from docketflow.plans import sql
from docketflow.session import checkpoint, resolve_output_dir
from docketflow.sources.outputs import (
    KeyedTable,
    AppendOnlyTable,
    Snapshot,
    publish_snapshot,
)
from docketflow.sources.tables import SCHEMAS, read_table, read_tables, table_path


def store_feed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the items from unprocessed polls to ``feed_records`` and return the new records.

    This makes data polled by a live relay available to the record-based reports. Each record gets
    the same ID that the relays use when posting that occurrence of the item.
    """
    path = table_path(resolve_output_dir(spark, out_dir), "feed_records")
    table = AppendOnlyTable(spark, path, f"{SCHEMAS['feed_records']}, poll_id bigint")
    existing = table.read()
    polls = read_table(spark, data_dir, "polls")
    new_polls = join_lookup(
        polls, existing.select("poll_id").distinct(), ["poll_id"], "left_anti"
    )
    return table.write(polls_to_records(new_polls))


# Omits `record_id` because its hash function is not available in DuckDB.
STORED_RECORDS_SQL = f"""
SELECT run_id, account_id, feed, pos, polled_at, item::VARCHAR AS item, poll_id
FROM {sql.POLL_ITEMS}"""


def validate_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the polled items into ``valid_items`` and ``invalid_items`` (with failure reasons).

    Polls whose items cannot be read are written to ``invalid_polls``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    polls = deduplicate_polls(read_table(spark, data_dir, "polls"))
    exploded = checkpoint(documents.validate_items(explode_polls_outer(polls)))
    publish_snapshot(
        filter_failed_polls(exploded), table_path(out_dir, "invalid_polls")
    )
    items = filter_item_rows(exploded)
    valid = publish_snapshot(
        items.filter("is_valid"), table_path(out_dir, "valid_items")
    )
    invalid = publish_snapshot(
        items.filter("NOT is_valid"), table_path(out_dir, "invalid_items")
    )
    return valid.unionByName(invalid).select("poll_id", "pos", "is_valid", "reasons")


VALIDATED_ITEMS_SQL = f"""
SELECT poll_id, pos, reasons = '' AS is_valid, reasons
FROM (
    SELECT *, if(json_type(item) != 'OBJECT', 'not_object', concat_ws(', ',
        if(item_id IS NOT NULL, NULL, 'bad_id'),
        if(folder_id > 0, NULL, 'bad_folder'),
        if(real_date, NULL, 'bad_date'),
        if(item_text != '', NULL, 'no_text'),
        if(feed != 'distributions' OR case_number != '', NULL, 'no_case_number'))) AS reasons
    FROM {sql.POLL_ITEMS})"""


def item_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``item_revisions``, the item version history that tracks provider corrections."""
    revisions = history.item_revisions(read_table(spark, data_dir, "feed_records"))
    return publish_snapshot(
        revisions, table_path(resolve_output_dir(spark, out_dir), "item_revisions")
    )


ITEM_REVISIONS_SQL = f"""
WITH starts AS (
    SELECT *, row_number() OVER in_item AS place,
        count(*) OVER (PARTITION BY account_id, item_key) AS of_item
    FROM {sql.RECORDS} WHERE item_id IS NOT NULL
    WINDOW in_item AS (PARTITION BY account_id, item_key ORDER BY polled_at, record_id)
    QUALIFY json_normalize(item) IS DISTINCT FROM lag(json_normalize(item)) OVER in_item)
SELECT account_id, feed, item_id, (row_number() OVER versions)::INT AS version_no, record_id,
    polled_at AS valid_from, lead(polled_at) OVER versions AS valid_to,
    coalesce(lead(place) OVER versions, of_item + 1) - place AS servings
FROM starts WINDOW versions AS (PARTITION BY account_id, item_key ORDER BY place)"""


def merge_item_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new polls into ``item_store``, which holds one current row per item.

    The first run bootstraps the store from the stored records. Each merge writes only the changed
    items and is atomic, so an interrupted merge leaves the store unchanged.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    records, polls = read_tables(spark, data_dir, "feed_records", "polls")
    initial_states = history.merge_item_states(history.records_to_item_states(records))
    store = KeyedTable(
        spark,
        table_path(out_dir, "item_store"),
        ITEM_KEY_COLUMNS,
        initial_states.schema,
    )
    store.write(initial_states, "history")

    # Poll IDs are logged first, but count as merged only once the store commits the same label.
    label = uuid.uuid4().hex
    merged_polls = AppendOnlyTable(
        spark, table_path(out_dir, "merged_polls"), "poll_id bigint"
    )
    new_polls = join_lookup(
        polls, merged_polls.read(store.labels()), ["poll_id"], "left_anti"
    )
    merged_polls.write(new_polls.select("poll_id").distinct(), label)
    updates = checkpoint(
        history.merge_item_states(history.polls_to_item_states(new_polls))
    )
    store.write(
        history.merge_item_states(store.read_matching(updates).unionByName(updates)),
        label,
    )
    return history.flatten_item_states(store.read())


ITEM_STORE_SQL = f"""
WITH servings AS (
    SELECT *, false AS polled, record_id AS source_id FROM {sql.RECORDS}
    UNION ALL BY NAME
    SELECT *, true AS polled, poll_id AS source_id FROM {sql.POLL_ITEMS})
SELECT account_id, feed, item_id, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
    count(*) AS servings,
    CASE WHEN bool_and(polled) THEN 'inserted' WHEN bool_or(polled) THEN 'updated'
        ELSE 'kept' END AS action,
    last(case_number ORDER BY polled_at, polled, source_id, pos) AS case_number,
    last(item_text ORDER BY polled_at, polled, source_id, pos) AS item_text
FROM servings WHERE item_id IS NOT NULL GROUP BY ALL"""


def upsert_case_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the polled items' documents into ``merged_documents`` without creating duplicates.

    The first run starts from the case system's export; later runs start from the latest snapshot.
    """
    polls, exported = read_tables(spark, data_dir, "polls", "case_documents")
    table = Snapshot(
        spark, table_path(resolve_output_dir(spark, out_dir), "merged_documents")
    )
    current = table.read() if table.labels() else exported
    updates = checkpoint(documents.latest_document_fields(polls))
    return table.write(documents.upsert_documents(current, updates)).drop("created_at")


UPSERTED_DOCUMENTS_SQL = f"""
WITH served AS (
    SELECT DISTINCT ON (account_id, item_key) * FROM {sql.POLL_ITEMS} WHERE item_id IS NOT NULL
    ORDER BY polled_at DESC, poll_id DESC, pos DESC)
SELECT document_id, account_id, item_key, coalesce(item_text, descricao) AS descricao,
    if(document_id IS NULL, true, ativo) AS ativo,
    coalesce(folder_id, handle_pasta) AS handle_pasta,
    if(document_id IS NULL, {sql.DOCUMENT_TYPE}, tipo_documento) AS tipo_documento,
    coalesce(item_date, data_documento) AS data_documento,
    CASE WHEN document_id IS NULL THEN 'inserted' WHEN item_id IS NULL THEN 'kept'
        ELSE 'updated' END AS action
FROM case_documents FULL JOIN served USING (account_id, item_key)"""


def repair_case_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deactivate each item's duplicate documents and move misfiled ones to their case's folder.

    Writes ``repaired_documents``, a full copy of the export, and ``document_repairs``, a change log
    with the old and new values. The case system itself is not modified.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tables = read_tables(spark, data_dir, "case_documents", "folders", "receipts")
    repaired = publish_snapshot(
        repairs.repair_documents(*tables), table_path(out_dir, "repaired_documents")
    )
    publish_snapshot(
        repairs.diff_repaired_documents(tables[0], repaired),
        table_path(out_dir, "document_repairs"),
    )
    return repaired.drop("descricao", "tipo_documento", "data_documento", "created_at")


_FOLDER_MATCH_CONDITION = """f.account_id = d.account_id AND opened_at <= created_at
    AND coalesce(closed_at > created_at, true)"""

REPAIRED_DOCUMENTS_SQL = f"""
WITH placed AS (
    SELECT *, EXISTS (FROM folders f WHERE folder_id = handle_pasta AND {_FOLDER_MATCH_CONDITION}) AS fits,
        (SELECT {sql.case_digits("case_number")} FROM receipts r
            WHERE r.account_id = d.account_id AND r.item_key = d.item_key
            ORDER BY sent_at DESC, receipt_id DESC LIMIT 1) AS case_digits
    FROM case_documents d WHERE ativo AND item_key IS NOT NULL),
judged AS (
    SELECT document_id, fits, first(document_id) OVER (PARTITION BY account_id, item_key
            ORDER BY fits DESC, created_at DESC, document_id DESC) AS survivor,
        (SELECT folder_id FROM folders f
            WHERE {sql.case_digits("case_number")} = case_digits AND {_FOLDER_MATCH_CONDITION}
            ORDER BY opened_at DESC, folder_id DESC LIMIT 1) AS home
    FROM placed d)
SELECT document_id, account_id, item_key, if(action = 'deactivated', false, ativo) AS ativo,
    if(action = 'moved', home, handle_pasta) AS handle_pasta, action,
    nullif(survivor, document_id) AS duplicate_of
FROM (
    SELECT *, CASE WHEN survivor != document_id THEN 'deactivated'
        WHEN fits IS NOT false THEN 'kept' WHEN home IS NULL THEN 'unresolved'
        ELSE 'moved' END AS action
    FROM case_documents LEFT JOIN judged USING (document_id))"""
