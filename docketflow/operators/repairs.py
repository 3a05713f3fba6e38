"""Repair of case system documents duplicated by resends or misfiled under incorrect folder ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, max_by, struct

from docketflow.functions.columns import case_when, coalesce_false
from docketflow.functions.items import case_digits
from docketflow.functions.times import to_micros
from docketflow.operators.cases import CASE, get_open_intervals
from docketflow.operators.joins import join_covering_intervals, join_lookup
from docketflow.operators.receipts import DELIVERY_KEY_COLUMNS, RECEIPT_ORDER
from docketflow.session import checkpoint

_REPAIRED_FIELDS = ("ativo", "handle_pasta")


def repair_documents(
    documents: DataFrame, folders: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return all documents after repair, with ``action`` and, for duplicates, ``duplicate_of``.

    Active documents are deduplicated to one survivor per item; the others are ``deactivated``. A
    folder is valid for a document if it belongs to the same account and was open when the document
    was created. A survivor in an invalid folder is ``moved`` to the newest valid folder of the case
    under which the item was last posted, or is ``unresolved`` if there is none. All other
    documents, such as inactive and manually entered ones, are ``kept``. The repair is idempotent:
    rerunning it on the result changes no document.
    """
    survivors = checkpoint(_select_survivors(documents, folders))
    target_folders = _find_target_folders(
        survivors.filter("NOT fits"), folders, receipts
    )
    survivor_lookup = survivors.join(target_folders, "document_id", "left").select(
        *DELIVERY_KEY_COLUMNS, struct("document_id", "fits", "home").alias("survivor")
    )
    action = case_when(
        [
            (~coalesce_false("ativo") | isnull("survivor"), "kept"),
            (col("survivor.document_id") != col("document_id"), "deactivated"),
            (col("survivor.fits"), "kept"),
            (isnull("survivor.home"), "unresolved"),
        ],
        "moved",
    )
    updates = {
        "ativo": expr("ativo AND action != 'deactivated'"),
        "handle_pasta": expr("if(action = 'moved', survivor.home, handle_pasta)"),
        "duplicate_of": expr("if(action = 'deactivated', survivor.document_id, NULL)"),
    }
    classified = join_lookup(
        documents, survivor_lookup, DELIVERY_KEY_COLUMNS
    ).withColumn("action", action)
    document_columns = documents.drop("action", "duplicate_of").columns
    return classified.withColumns(updates).select(
        *document_columns, "action", "duplicate_of"
    )


def diff_repaired_documents(documents: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return deactivated and moved documents with the old and new values of the repaired fields."""
    old = documents.select(
        "document_id", *(col(c).alias(f"old_{c}") for c in _REPAIRED_FIELDS)
    )
    new = repaired.filter("action IN ('deactivated', 'moved')").select(
        "document_id",
        *DELIVERY_KEY_COLUMNS,
        "action",
        "duplicate_of",
        *(col(c).alias(f"new_{c}") for c in _REPAIRED_FIELDS),
    )
    return new.join(old, "document_id")


def _select_survivors(documents: DataFrame, folders: DataFrame) -> DataFrame:
    """Select one active document per item, preferring a valid folder (``fits``), then the newest."""
    folder_lookup = folders.withColumnRenamed("folder_id", "handle_pasta")
    is_folder_valid = expr(
        "opened_at <= created_at AND (closed_at IS NULL OR closed_at > created_at)"
    )
    sort_key = struct(
        coalesce_false(is_folder_valid).alias("fits"), "created_at", "document_id"
    )
    active = documents.filter("ativo AND item_key IS NOT NULL")
    return (
        join_lookup(active, folder_lookup, ["account_id", "handle_pasta"])
        .groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(F.max(sort_key).alias("best"))
        .select(*DELIVERY_KEY_COLUMNS, "best.*")
    )


def _find_target_folders(
    misfiled: DataFrame, folders: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Find the target folder (``home``) of each posted, misfiled document; null if none is valid."""
    latest_case_number = max_by("case_number", struct(*RECEIPT_ORDER))
    cases = receipts.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        case_digits(latest_case_number).alias("case_digits")
    )
    points = misfiled.join(cases, DELIVERY_KEY_COLUMNS).withColumn(
        "at", to_micros("created_at")
    )
    joined = join_covering_intervals(
        points, get_open_intervals(folders), CASE, "document_id"
    )
    return joined.select("document_id", col("value.folder_id").alias("home"))
