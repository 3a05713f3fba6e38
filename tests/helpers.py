"""Helpers for building test tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketflow.protocol import FEEDS
from docketflow.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 3, 9, 2, 0)

# JSON string columns, compared by parsed value so that formatting is ignored.
JSON_COLUMNS = ("item", "payload", "value_json")

# Maps DuckDB type names to Spark type names where they differ.
DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def account(account_id, **overrides):
    # The usernames, secret names and URLs are fake test values.
    return {
        "account_id": account_id,
        "pub_user": f"pub{account_id}",
        "pub_secret_ref": f"PUB_{account_id}",
        "dist_user": f"dist{account_id}",
        "dist_secret_ref": f"DIST_{account_id}",
        "sink_url": f"https://cases{account_id}.example/documents",
        "sink_token_ref": f"TOKEN_{account_id}",
        "provider_url": "https://provider.example/api",
        "portal_user": f"robot{account_id}",
    } | overrides


def poll(poll_id, body, feed="publications", **overrides):
    return {
        "poll_id": poll_id,
        "run_id": 1,
        "account_id": 1,
        "feed": feed,
        "envelope_key": next(spec.envelope_key for spec in FEEDS if spec.name == feed),
        "polled_at": at(minutes=poll_id),
        "status": 200,
        "body": _text(body),
    } | overrides


def record(record_id, item, **overrides):
    return {
        "record_id": record_id,
        "run_id": 1,
        "account_id": 1,
        "feed": "publications",
        "pos": record_id,
        "polled_at": at(minutes=record_id),
        "item": _text(item),
    } | overrides


def receipt(receipt_id, item_key, status, **overrides):
    return {
        "receipt_id": receipt_id,
        "record_id": receipt_id,
        "run_id": 1,
        "account_id": 1,
        "feed": (item_key or "publications").partition(":")[0],
        "item_key": item_key,
        "sent_at": at(minutes=receipt_id),
        "request_bytes": 100,
        "status": status,
    } | overrides


def ack(ack_id, payload, **overrides):
    return {
        "ack_id": ack_id,
        "run_id": 1,
        "account_id": 1,
        "feed": "publications" if "Ids" in (payload or "") else "distributions",
        "sent_at": at(minutes=ack_id),
        "payload": _text(payload),
        "status": 200,
    } | overrides


def case_folder(folder_id, **overrides):
    return {
        "folder_id": folder_id,
        "account_id": 1,
        "opened_at": START_TIME,
    } | overrides


def case_document(document_id, item_key, **overrides):
    return {
        "document_id": document_id,
        "account_id": 1,
        "item_key": item_key,
        "ativo": True,
        "created_at": at(minutes=document_id),
    } | overrides


def step(run_id, name, **overrides):
    return {
        "run_id": run_id,
        "step": name,
        "account_id": 1,
        "started_at": START_TIME,
        "base_url": "https://portal.example",
        "status": 200,
    } | overrides


def capture(capture_id, content, **overrides):
    return {
        "capture_id": capture_id,
        "account_id": 1,
        "file_name": "response.html",
        "saved_at": at(minutes=capture_id),
        "content": content,
    } | overrides


def api_doc(doc_id, body, **overrides):
    return {
        "doc_id": doc_id,
        "account_id": 1,
        "fetched_at": at(minutes=doc_id),
        "url": "https://cases.example/description",
        "status": 200,
        "body": _text(body),
    } | overrides


def write_tables(folder: Path, **tables) -> str:
    """Append the given rows to each named table as one Parquet file."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(folder), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), part_file)
    return str(folder)


def read_rows(folder, name) -> list[dict]:
    """Read all rows under a table's directory without using Spark."""
    return pq.read_table(table_path(str(folder), name)).to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_matches_sql(df, sql: str, folder) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB result on the same data."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            dir_glob = path / "commit=*" if any(path.glob("commit=*")) else path
            file_glob = dir_glob / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(path.stem)
        reference = connection.sql(sql)
        types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in reference.types
        ]
        assert df.dtypes == list(zip(reference.columns, types))
        actual, expected = (
            _to_multiset(df.columns, rows)
            for rows in (df.collect(), reference.fetchall())
        )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"


def count_scanned_rows(df) -> int:
    """Run the query and count the rows its Parquet scans output after data skipping."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = [leaves.apply(n) for n in range(leaves.size())]
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def configured(spark, conf):
    original_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _to_multiset(columns, rows) -> Counter:
    return Counter(tuple(map(_normalize_value, columns, row)) for row in rows)


def _normalize_value(column, value):
    if column in JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value, parse_float=_parse_number), sort_keys=True)
    if isinstance(value, float):
        return f"{value:.12g}"
    return tuple(value) if isinstance(value, list) else value


def _parse_number(text):
    return int(float(text)) if float(text).is_integer() else float(text)
