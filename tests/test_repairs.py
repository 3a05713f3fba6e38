"""Tests for case document repairs, using hand-computed expected results."""

from docketflow.jobs.items import repair_case_documents
from docketflow.operators.repairs import repair_documents
from docketflow.sources.tables import read_tables, table_path
from tests.helpers import (
    at,
    case_document,
    case_folder,
    read_rows,
    receipt,
    collect_sorted_tuples,
)

CASE_NUMBER = "0000001-00.2025.0.00.0001"


def test_repair_deactivates_duplicates_and_moves_misfiled_documents_idempotently(
    spark, data_dir, out_dir
):
    input_dir = data_dir(
        folders=[
            case_folder(10, case_number=CASE_NUMBER),
            case_folder(
                11, case_number=" 00000010020250000001", opened_at=at(minutes=5)
            ),
            case_folder(
                12,
                case_number=CASE_NUMBER,
                opened_at=at(minutes=5),
                closed_at=at(minutes=5),
            ),
            case_folder(
                13, case_number=CASE_NUMBER, opened_at=at(minutes=5), account_id=2
            ),
        ],
        case_documents=[
            case_document(1, "publications:1", handle_pasta=10),
            case_document(2, "publications:1", handle_pasta=99),
            case_document(3, "publications:1", handle_pasta=10, ativo=None),
            case_document(4, "publications:2", handle_pasta=99),
            case_document(5, "publications:2", handle_pasta=13, descricao="as it was"),
            case_document(6, "publications:3"),
            case_document(7, None, handle_pasta=99),
        ],
        receipts=[
            receipt(1, "publications:2", 200, case_number="an older number"),
            receipt(2, "publications:2", 500, case_number=CASE_NUMBER),
            receipt(3, "publications:3", 200, case_number=CASE_NUMBER),
            receipt(4, "publications:3", 200),
        ],
    )
    assert collect_sorted_tuples(
        repair_case_documents(spark, input_dir, out_dir).drop("account_id", "item_key")
    ) == [
        (1, True, 10, "kept", None),
        (2, False, 99, "deactivated", 1),
        (3, None, 10, "kept", None),
        (4, False, 99, "deactivated", 5),
        (5, True, 11, "moved", None),
        (6, True, None, "unresolved", None),
        (7, True, 99, "kept", None),
    ]
    changes = {
        row["document_id"]: row for row in read_rows(out_dir, "document_repairs")
    }
    assert sorted(changes) == [2, 4, 5]
    assert (changes[2]["old_ativo"], changes[2]["new_ativo"]) == (True, False)
    assert (changes[5]["old_handle_pasta"], changes[5]["new_handle_pasta"]) == (13, 11)

    repaired_df = spark.read.parquet(table_path(out_dir, "repaired_documents"))
    rerun_df = repair_documents(
        repaired_df, *read_tables(spark, input_dir, "folders", "receipts")
    )
    assert set(collect_sorted_tuples(rerun_df, "action")) == {
        ("kept",),
        ("unresolved",),
    }
    assert collect_sorted_tuples(rerun_df.filter("document_id = 5"), "descricao") == [
        ("as it was",)
    ]
