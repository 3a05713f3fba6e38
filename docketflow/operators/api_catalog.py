"""Analysis of the operations, models and versions in the case system's OpenAPI specs."""

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    max_by,
    regexp_extract_all,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
)
from pyspark.sql.pandas.types import from_arrow_type

from docketflow.functions.columns import case_when, coalesce_false
from docketflow.functions.statuses import is_rejected
from docketflow.functions.variants import (
    as_array,
    as_boolean,
    as_map,
    as_string,
    is_object,
    get_field,
)
from docketflow.operators.downloads import (
    get_distinct_objects,
    analyse_distinct_objects,
    with_digest,
)
from docketflow.operators.joins import join_as_of, join_lookup
from docketflow.operators.ordered import previous_value, with_running_scans
from docketflow.operators.receipts import deduplicate_receipts
from docketflow.protocol import DOCUMENT_FIELDS, INSERT_DOCUMENT
from docketflow.session import checkpoint

# The keys of an OpenAPI 2 path item that are operations.
_HTTP_METHODS = ("get", "put", "post", "delete", "options", "head", "patch")
_PATHS_SCHEMA = (
    "map<string, map<string, struct<operationId: variant, deprecated: variant>>>"
)

# Matches a model `$ref` as serialised by `to_json`. Quotes inside strings are escaped there, so the
# pattern can only match a real object member. It captures the model name, still JSON-escaped.
_MODEL_REF_PATTERN = r'[{,]"\$ref":"#/definitions/((?:[^"\\]++|\\.)*+)"'
_DEPENDENCY_TYPE = pa.struct(
    {
        "digest": pa.string(),
        "model": pa.string(),
        "dependency": pa.string(),
        "distance": pa.int32(),
        "dangling": pa.bool_(),
    }
)
_DEPENDENCIES_PER_BATCH = 10_000


def extract_api_operations(
    docs: DataFrame, substring: str = INSERT_DOCUMENT
) -> DataFrame:
    """Return one row per operation in each usable download, flagging ids with ``substring``."""
    operations = analyse_distinct_objects(
        docs, lambda objects: objects.select("digest", inline(_operations()))
    )
    is_insert = coalesce_false(col("details.operation_id").contains(substring)).alias(
        "inserts_document"
    )
    return operations.select(
        "doc_id", *_route_parts(), "account_id", "details.*", is_insert
    )


def detect_api_changes(docs: DataFrame) -> DataFrame:
    """Return operations ``added``, ``removed`` or ``changed`` since an account's previous download.

    Consecutive downloads are compared by digest, and operations are joined only where those differ.
    """
    specs = get_distinct_objects(docs).where(is_object("root", "$.paths"))
    operations_by_route = map_from_entries(_operations()).alias("now")
    catalogues = checkpoint(specs.select("digest", operations_by_route))
    downloads = with_digest(docs).select("doc_id", "account_id", "fetched_at", "digest")
    pairs = with_running_scans(
        join_lookup(downloads, catalogues, ["digest"], "left_semi"),
        ["account_id"],
        ["fetched_at", "doc_id"],
        previous_doc_id=previous_value("doc_id"),
        previous_digest=previous_value("digest"),
    ).where("digest != previous_digest")

    def classify_change(_: Column, old: Column, new: Column) -> Column:
        return case_when(
            [(isnull(old), "added"), (isnull(new), "removed"), (old != new, "changed")]
        )

    previous_catalogues = catalogues.toDF("previous_digest", "before")
    changes = explode(map_zip_with("before", "now", classify_change)).alias(
        "route", "change_kind"
    )
    return (
        join_lookup(
            join_lookup(pairs, catalogues, ["digest"]),
            previous_catalogues,
            ["previous_digest"],
        )
        .select("doc_id", "account_id", "previous_doc_id", changes)
        .where("change_kind IS NOT NULL")
        .select(
            "doc_id", *_route_parts(), "account_id", "previous_doc_id", "change_kind"
        )
    )


def check_payload_schema(
    docs: DataFrame,
    sent_fields: Mapping[str, str] = DOCUMENT_FIELDS,
    substring: str = INSERT_DOCUMENT,
) -> DataFrame:
    """Validate ``sent_fields`` (name to JSON type) against each download's insert model.

    The model is the first object under ``definitions`` whose name contains ``substring``. A field
    is ``ok``, ``wrong_type``, ``unchecked`` (no plain type), ``undeclared`` or
    ``missing_required``.
    """
    sent_names = lit(list(sent_fields))
    required_names = array_compact(
        transform(as_array("model", "$.required"), as_string)
    )
    field_names = coalesce(array_union(sent_names, required_names), sent_names)
    field = col("field_name")
    sent_type = case_when(
        (field == name, field_type) for name, field_type in sent_fields.items()
    )
    verdict = case_when(
        [
            (isnull(sent_type), "missing_required"),
            (isnull("property"), "undeclared"),
            (isnull("declared_type"), "unchecked"),
            (col("declared_type") == sent_type, "ok"),
        ],
        "wrong_type",
    )

    def validate_fields(objects: DataFrame) -> DataFrame:
        return (
            _with_model(objects, substring)
            .withColumn("properties", as_map("model", "$.properties"))
            .withColumn("field_name", explode(field_names))
            .withColumn("property", try_element_at("properties", field))
            .withColumn("declared_type", as_string(get_field("property", "type")))
            .select("digest", field, "declared_type", verdict.alias("verdict"))
        )

    return analyse_distinct_objects(docs, validate_fields).select(
        "doc_id", field, "declared_type", "verdict"
    )


def compute_schema_closure(docs: DataFrame) -> DataFrame:
    """Return each model's direct and transitive dependencies with their shortest-path distances.

    References never cross documents, so each distinct document's small graph is traversed within
    its partition. Iterative self-joins would shuffle all references once per level of depth.
    """
    refs = transform_values(
        as_map("root", "$.definitions"),
        lambda _, model: regexp_extract_all(to_json(model), lit(_MODEL_REF_PATTERN)),
    )

    def compute_closure(objects: DataFrame) -> DataFrame:
        graphs = objects.select("digest", refs.alias("links"))
        return graphs.mapInArrow(
            _iter_dependency_batches, from_arrow_type(_DEPENDENCY_TYPE)
        )

    return analyse_distinct_objects(docs, compute_closure).select(
        "doc_id", *_DEPENDENCY_TYPE.names[1:]
    )


def rejections_by_api_version(receipts: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute rejection rates by account and the latest API version downloaded as of each post."""
    version = as_string(get_field("root", "info", "version")).alias("api_version")
    version_history = checkpoint(
        analyse_distinct_objects(
            docs, lambda objects: objects.select("digest", version)
        )
        .where("api_version IS NOT NULL")
        .groupBy("account_id", col("fetched_at").alias("sent_at"))
        .agg(max_by("api_version", "doc_id").alias("api_version"))
    )
    with_previous = with_running_scans(
        version_history,
        ["account_id"],
        ["sent_at"],
        before=previous_value("api_version"),
    )
    version_changes = with_previous.where("api_version IS DISTINCT FROM before")
    posts = deduplicate_receipts(receipts, "account_id", "sent_at", "status")
    rejected_count = count_if(is_rejected())
    return (
        join_as_of(
            posts,
            version_changes,
            ["account_id"],
            "sent_at",
            "receipt_id",
            "api_version",
        )
        .groupBy("account_id", "api_version")
        .agg(
            count("*").alias("requests"),
            rejected_count.alias("rejected"),
            (rejected_count / count("*")).alias("rejected_share"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def _with_model(objects: DataFrame, substring: str) -> DataFrame:
    """Add the first object definition whose name contains ``substring`` as ``model``.

    Rows without a matching definition are dropped.
    """
    names_in_order = json_object_keys(get_json_object("body", "$.definitions"))
    candidates = transform(
        F.filter(names_in_order, lambda name: name.contains(substring)),
        lambda name: try_element_at(as_map("root", "$.definitions"), name),
    )
    models = F.filter(candidates, lambda candidate: is_object(candidate))
    return objects.withColumn("model", explode(F.slice(models, 1, 1)))


def _operations() -> Column:
    """Extract the operations in ``root`` as an array of ``(route, details)``.

    A route is the string ``<method> <path>``, because Spark compares struct map keys pairwise.
    """

    def extract_path_operations(path: Column) -> Column:
        def build_entry(method: Column) -> Column:
            operation = method["value"]
            route = concat_ws(" ", method["key"], path["key"])
            details = struct(
                as_string(operation["operationId"]).alias("operation_id"),
                coalesce_false(as_boolean(operation["deprecated"])).alias("deprecated"),
            )
            return struct(route.alias("route"), details.alias("details"))

        methods = map_filter(
            path["value"], lambda k, v: k.isin(*_HTTP_METHODS) & isnotnull(v)
        )
        return transform(map_entries(methods), build_entry)

    paths = map_entries(try_variant_get("root", "$.paths", _PATHS_SCHEMA))
    return flatten(array_compact(transform(paths, extract_path_operations)))


def _route_parts() -> list[Column]:
    parts = split("route", " ", 2)
    return [parts[1].alias("api_path"), parts[0].alias("http_method")]


def _iter_dependency_batches(
    graphs: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield dependency rows in bounded batches, as one large document can produce very many."""
    rows = (
        (graph["digest"], *dependency)
        for batch in graphs
        for graph in batch.to_pylist()
        for dependency in _traverse_dependencies(graph["links"] or ())
    )
    while chunk := list(islice(rows, _DEPENDENCIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _DEPENDENCY_TYPE))


def _traverse_dependencies(
    refs: Sequence[tuple[str, list[str]]],
) -> Iterator[tuple[str, str, int, bool]]:
    """Run a breadth-first search from each model in one document."""
    adjacency = {
        model: {json.loads(f'"{name}"') for name in names} for model, names in refs
    }
    for model, frontier in adjacency.items():
        seen, distance = set(), 1
        while frontier:
            yield from (
                (model, name, distance, name not in adjacency) for name in frontier
            )
            seen |= frontier
            frontier = {
                target for name in frontier for target in adjacency.get(name, ())
            } - seen
            distance += 1
