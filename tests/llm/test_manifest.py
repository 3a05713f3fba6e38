import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from docketflow.llm.manifest import (
    audit_copy,
    build_manifest,
    compute_root_from_witness,
    update_manifest,
    find_missing_subtrees,
)
from docketflow.llm.queries import manifest_proofs
from docketflow.llm.tables import SCHEMAS
from docketflow.llm.witnesses import PROOF_STEP_TYPE, MerkleTree
from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def reference_merkle_tree(nodes):
    """Return the Merkle root and each node's witness, building the tree level by level."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append(
            [digest(*levels[-1][n : n + 2]) for n in range(0, len(levels[-1]), 2)]
        )

    def get_proof_step(level, index):
        sibling = "".join(level[index ^ 1 :][:1])
        return (sibling, "") if index % 2 else ("", sibling)

    witnesses = [
        [get_proof_step(level, n >> h) for h, level in enumerate(levels[:-1])]
        for n in range(len(nodes))
    ]
    return levels[-1][0], witnesses


def reference_manifest(rows):
    """Return ``(row, position, leaf, subroot, root, witness)`` for each row."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(*row)))
    lang_groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [
        reference_merkle_tree([leaf(*row) for row in group]) for group in lang_groups
    ]
    root, subroot_witnesses = reference_merkle_tree(
        [subroot for subroot, _ in subtrees]
    )
    return [
        (
            row,
            position,
            leaf(*row),
            subroot,
            root,
            leaf_witnesses[position] + subroot_witness,
        )
        for group, (subroot, leaf_witnesses), subroot_witness in zip(
            lang_groups, subtrees, subroot_witnesses
        )
        for position, row in enumerate(group)
    ]


def reference_proofs(rows):
    for (
        (doc_id, *rest, n_chars),
        _,
        leaf_hash,
        subroot,
        root,
        witness,
    ) in reference_manifest(rows):
        if n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0:
            n_chars += 1
        computed_root = leaf(doc_id, *rest, n_chars)
        for left, right in witness:
            computed_root = digest(left, computed_root, right)
        proof = digest(*(left + right for left, right in witness))
        yield doc_id, leaf_hash, subroot, root, proof, computed_root, computed_root == root


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["documents"])


def assert_matches_reference(manifest, rows):
    actual = [(*row[:6], list(map(tuple, row.witness))) for row in manifest.collect()]
    expected = [(row[0], row[2], *rest) for row, *rest in reference_manifest(rows)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_incremental_tree_matches_reference_at_every_size():
    for size in range(1, 70):
        nodes = [digest(str(n)) for n in range(size)]
        tree = MerkleTree((size - 1).bit_length())
        for node in nodes:
            tree.append(node)
        root, witnesses = reference_merkle_tree(nodes)
        assert tree.close() == root
        actual = tree.witnesses(pa.array([("up", "")], PROOF_STEP_TYPE)).to_pylist()
        steps = [
            [(step["left"], step["right"]) for step in witness] for witness in actual
        ]
        assert steps == [[*witness, ("up", "")] for witness in witnesses]


def test_skewed_language_spanning_multiple_block_levels_and_slices(spark, as_if_huge):
    sizes = {"en": 33, "de": 16, "fr": 5, "￿": 2, "𝒜": 1, "": 4, None: 3}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 101 - 50, f"text {n}", lang, "web", n) for n, lang in enumerate(langs)
    ]
    assert_matches_reference(
        build_manifest(documents(spark, rows), block_height=2), rows
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (n, text, "en", None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "é" * 2_000_000])
    ]
    rows += [
        rows[1],
        (1, "another text", "en", "", -1),
        *[(None, None, None, None, None)] * 2,
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "7 AS leaf", "7 AS tree", "7 AS position"
    )
    assert_matches_reference(build_manifest(docs), rows)
    assert build_manifest(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two nodes"):
        build_manifest(docs, block_height=0)


@pytest.mark.parametrize("n_chars", [2**63 - 1, None])
def test_single_document_leaf_equals_root(spark, tmp_path, n_chars):
    doc_id = next(n for n in range(99) if zlib.crc32(str(n).encode()) % 7 == 0)
    rows = [(doc_id, "alone", "en", "web", n_chars)]
    (proof,) = manifest_proofs(
        spark, write_corpus(spark, tmp_path, documents=rows)
    ).collect()
    assert [proof] == list(reference_proofs(rows))
    assert proof.leaf == proof.root and proof.verified == (n_chars is None)


def test_audit_copy_trusts_only_the_root_hash(spark, out_dir):
    rows = [(n, f"text {n}", "en", "web", 6) for n in range(5)]
    build_manifest(documents(spark, rows)).write.parquet(out_dir)
    manifest = spark.read.parquet(out_dir)
    (root,) = {
        computed_root
        for (computed_root,) in manifest.select(
            compute_root_from_witness("leaf")
        ).collect()
    }

    # Simulate tampering: edit two documents and forge a manifest row to hide one of the edits.
    edited_row = (1, "text 1!", "en", "web", 6)
    forged_row = (4, "forged", "en", "web", 6)
    forged_leaf = when(col("doc_id") == 4, leaf(*forged_row)).otherwise(col("leaf"))
    copy_df = documents(
        spark, [rows[0], rows[0], edited_row, rows[3], forged_row, (9, "", "", "", 0)]
    )
    actual = dict(
        audit_copy(copy_df, manifest.withColumn("leaf", forged_leaf), root).collect()
    )
    assert actual == {
        0: "intact",
        1: "changed",
        2: "missing",
        3: "intact",
        4: "added",
        9: "added",
    }


def test_detects_missing_manifest_rows_from_sibling_hashes(spark):
    rows = [(n, f"text {n}", "en", "web", 6) for n in [*range(9), 9, 9]]
    leaves = [leaf(*row) for row in rows]
    root, witnesses = reference_merkle_tree(leaves)
    schema = "leaf string, witness array<struct<left: string, right: string>>"

    def find_missing(*dropped_indices, forged=()):
        proofs = [
            proof
            for n, proof in enumerate(zip(leaves, witnesses))
            if n not in dropped_indices
        ]
        manifest = spark.createDataFrame([*proofs, *proofs[:1], *forged], schema)
        with_colliding_columns = manifest.selectExpr("*", "7 AS digest", "7 AS step")
        return dict(find_missing_subtrees(with_colliding_columns, root).collect())

    assert find_missing() == {}
    assert find_missing(1, 4, 5, 6, 7, 10) == {
        "0001": leaves[1],
        "01": reference_merkle_tree(leaves[4:8])[0],
        "101": digest(leaves[10]),
    }
    # Simulate tampering with forged manifest rows.
    assert find_missing(2, forged=[(leaves[0], witnesses[2]), (None, None)]) == {
        "0010": leaves[2]
    }
    assert find_missing(*range(11)) == {"": root}


def test_update_needs_no_original_text_and_rejects_incomplete_manifest(spark, out_dir):
    rows = [
        (n, f"text {n}", ["en", "de", None][n % 3], "web", 6) for n in range(0, 24, 2)
    ]
    rows += [(None, "no id", "en", None, None), (30, "the only one", "fr", "web", 12)]
    build_manifest(documents(spark, rows)).write.parquet(out_dir)
    manifest = spark.read.parquet(out_dir)
    root = reference_manifest(rows)[0][4]

    new_rows = [
        (4, "changed", "en", "", 7),
        (5, "between", "de", "", 7),
        *[(99, None, "", "", 0)] * 2,
    ]
    added_df = documents(spark, new_rows).selectExpr("*", "7 AS key", "7 AS digest")
    removed_ids = [4, 4, 30, 77, None]
    removed_df = spark.createDataFrame([(n,) for n in removed_ids], "doc_id long")
    remaining_rows = [row for row in rows if row[0] not in removed_ids]
    assert_matches_reference(
        update_manifest(manifest, root, added_df, removed_df), remaining_rows + new_rows
    )
    with pytest.raises(ValueError, match="do not add up"):
        update_manifest(manifest.filter("NOT doc_id <=> 8"), root, added_df)


def test_manifest_proofs_match_reference_on_sample_data(spark, samples):
    table = pq.read_table(samples / "sf0.01" / "documents.parquet")
    rows = [tuple(row.values()) for row in table.to_pylist()]
    proofs = manifest_proofs(spark, str(samples / "sf0.01")).collect()
    assert sorted(proofs) == sorted(reference_proofs(rows))
    assert 0 < sum(not proof.verified for proof in proofs) < len(rows) / 5
