"""Merkle manifests: a root hash that commits to a dataset, and an inclusion proof per document.

Each language has a tree over its documents, and a top-level tree combines the languages. Trees are
split into aligned *blocks*, each a whole subtree over a power-of-two number of nodes. A task
streams a block through a :class:`~.witnesses.MerkleTree`. The block roots become the nodes of the
next tier, and this repeats until one block remains. A top-down pass then appends the witness of
each block's root to the witnesses of all its nodes.

No task holds more than one block, however skewed the corpus is by language. Texts are hashed
before any shuffle, and only one witness per block is shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    sha2,
    shiftright,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from docketflow.functions.columns import (
    ColumnOrName,
    as_column,
    case_when,
    coalesce_false,
    coalesce_zero,
)
from docketflow.llm.witnesses import PROOF_STEP_TYPE, MerkleTree
from docketflow.operators.joins import join_lookup
from docketflow.session import checkpoint

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK_KEY = ["tree", "block"]
_NODE_SCHEMA = "tree binary, position long, size long, digest string"
_PROOF_SCHEMA = pa.schema(
    {"subroot": pa.string(), "root": pa.string(), "witness": pa.list_(PROOF_STEP_TYPE)}
)
# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def leaf_hash(fields: Sequence[ColumnOrName] = LEAF_FIELDS) -> Column:
    """Hash the fields with SHA-256, each encoded as ``<UTF-8 length>:<value>`` or ``-`` if null."""
    values = (as_column(field).cast("string") for field in fields)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def compute_root_from_witness(
    leaf: ColumnOrName, witness: ColumnOrName = "witness"
) -> Column:
    """Recompute the root hash. It matches the manifest's only if the witness proves this leaf."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["left"], node, step["right"]), 256)

    return aggregate(witness, as_column(leaf), hash_parent)


def build_manifest(
    docs: DataFrame, carry: Mapping[str, Column] | None = None, block_height: int = 12
) -> DataFrame:
    """Build a manifest with one row and inclusion proof per input row.

    The columns are ``doc_id``, ``lang``, the ``position`` in that language, the :func:`leaf_hash`
    as ``leaf``, the language's ``subroot``, the dataset's ``root`` and the ``witness`` for
    :func:`compute_root_from_witness`. ``carry`` adds values computed from the input to the
    ``carried`` struct; other columns are ignored. Blocks have ``2 ** block_height`` nodes, and the
    block size does not affect the result.

    Each language's leaves are sorted by ``doc_id`` and the subroots by the bytes of ``lang``, both
    ascending with nulls first. A parent is the SHA-256 of its two children's hex digests, or of one
    digest for an unpaired last node. A single node is its own root. Rows with the same id are
    ordered by leaf hash, and duplicate rows each get a leaf. Null and empty fields hash
    differently, texts are never truncated, and an empty input yields no rows and no root.
    """
    carry_columns = [value.alias(name) for name, value in (carry or {}).items()]
    extra_columns = {"carried": struct(*carry_columns)} if carry_columns else {}
    return _build_proofs(
        _build_leaves(docs, **extra_columns),
        _MerkleForest(block_height),
        list(extra_columns),
    )


def update_manifest(
    manifest: DataFrame,
    root: str,
    added: DataFrame,
    removed: DataFrame | None = None,
    block_height: int = 12,
) -> DataFrame:
    """Build the manifest for a dataset's next version without rereading its existing texts.

    Deletes the rows whose ``doc_id`` is in ``removed`` and inserts the rows of ``added``, so an
    updated document belongs in both. The result equals :func:`build_manifest` on the new dataset.
    ``removed`` may contain duplicate or unknown ids, and a null id deletes the rows with a null id.

    Raises ``ValueError`` unless the existing leaves hash to the published ``root``, so that forged
    or dropped rows in the stored manifest cannot propagate into the new root.
    """
    forest = _MerkleForest(block_height)
    old_leaves = manifest.select(
        "doc_id", "lang", _tree_key().alias("tree"), col("leaf").alias("digest")
    )
    _, subroot_tiers = _build_tiers(old_leaves, forest)
    if [row.digest for row in subroot_tiers[-1].take(1)] != [root]:
        raise ValueError(f"the leaves of the manifest do not add up to {root}")
    if removed is not None:
        removed_keys = removed.select(struct("doc_id").alias("key")).distinct()
        old_leaves = join_lookup(
            old_leaves.withColumn("key", struct("doc_id")),
            removed_keys,
            ["key"],
            "left_anti",
        )
    return _build_proofs(
        old_leaves.drop("key").unionByName(_build_leaves(added)), forest
    )


def audit_copy(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify a copy of a dataset against its manifest, trusting only the published ``root``.

    Returns a ``status`` for every ``doc_id`` on either side, including null: ``intact`` if the copy
    has exactly the verified rows for that id, ``added`` if the id has no verified rows, ``missing``
    if the copy has no rows for it, and ``changed`` otherwise. Manifest rows whose witness does not
    verify against ``root`` are excluded. Duplicate rows count once, and other columns are ignored.
    Documents absent from both sides are not reported; use :func:`find_missing_subtrees` for those.
    """
    verified = manifest.where(compute_root_from_witness("leaf") == root).select(
        "doc_id", "leaf"
    )
    present = docs.select(
        "doc_id", leaf_hash().alias("leaf"), lit(True).alias("present")
    )
    combined = present.unionByName(
        verified.withColumn("proven", lit(True)), allowMissingColumns=True
    )
    flags = (
        coalesce_false(bool_or(name)).alias(name) for name in ("present", "proven")
    )
    status = case_when(
        [
            (bool_and(col("present") & col("proven")), "intact"),
            (~bool_or("proven"), "added"),
            (~bool_or("present"), "missing"),
        ],
        "changed",
    )
    return (
        combined.groupBy("doc_id", "leaf")
        .agg(*flags)
        .groupBy("doc_id")
        .agg(status.alias("status"))
    )


def find_missing_subtrees(manifest: DataFrame, root: str) -> DataFrame:
    """Find the maximal subtrees of the published ``root`` with no verified leaf in the manifest.

    The result is empty if and only if the manifest is complete. Each witness lists the sibling
    hashes along its path, so a node reached through only one child reveals the missing one. Returns
    that subtree's ``digest`` and its ``path`` from the root, where 0 is left and 1 is right.

    Rows whose witness is null or does not verify against ``root`` are excluded. If no row verifies,
    the root itself is reported. Duplicate rows count once, and other columns are ignored. Adjacent
    rows share ancestors, so only about two proof steps per row are shuffled.
    """
    verified = manifest.where(compute_root_from_witness("leaf") == root).select(
        "witness"
    )
    if verified.isEmpty():
        return manifest.sparkSession.createDataFrame(
            [("", root)], "path string, digest string"
        )
    steps_from_root = reverse("witness")
    path_bits = transform(
        steps_from_root, lambda step: when(step["left"] == "", "0").otherwise("1")
    )
    steps = verified.select(
        array_join(path_bits, "").alias("turns"),
        posexplode(steps_from_root).alias("depth", "step"),
    )
    siblings = steps.selectExpr(
        "left(turns, depth) AS fork",
        "if(step.left = '', '1', '0') AS turn",
        "concat(step.left, step.right) AS digest",
    )
    by_parent = siblings.where("digest != ''").distinct().groupBy("fork")
    aggregates = (F.min(name).alias(name) for name in ("turn", "digest"))
    missing = by_parent.agg(*aggregates, count("*").alias("sides")).where("sides = 1")
    return missing.select(concat("fork", "turn").alias("path"), "digest")


@dataclass(frozen=True)
class _MerkleForest:
    """Builds multiple Merkle trees tier by tier. Each tier has the ``_NODE_SCHEMA`` columns."""

    block_height: int

    def __post_init__(self) -> None:
        if self.block_height < 1:
            raise ValueError("a block has at least two nodes")

    def grow(self, nodes: DataFrame, order_by: Sequence[str]) -> list[DataFrame]:
        """Build all tiers from the sorted nodes of each ``tree``. The last tier holds the roots."""
        indexed, max_size = _assign_positions(nodes, order_by)
        tiers = [indexed]
        for _ in range(0, max(_height(max_size), 1), self.block_height):
            blocks = self._blocks(
                tiers[-1].select("tree", "position", "size", "digest")
            )
            tiers.append(
                checkpoint(
                    blocks.applyInArrow(lambda block: self._root(block), _NODE_SCHEMA)
                )
            )
        return tiers

    def prove(self, tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
        """Return the lowest tier with ``_PROOF_SCHEMA`` columns propagated down from ``roots``."""
        proofs = roots
        for tier in reversed(tiers[:-1]):
            proofs = self._prove_tier(tier, proofs)
        return proofs

    def _prove_tier(self, tier: DataFrame, parent_tier: DataFrame) -> DataFrame:
        schema = StructType(
            tier.schema.fields + from_arrow_schema(_PROOF_SCHEMA).fields
        )
        arrow_schema = to_arrow_schema(schema)

        def prove_block(block: pa.Table, parent: pa.Table) -> pa.Table:
            block = block.sort_by("position")
            tree, _ = self._appended(block)
            roots = [
                pa.repeat(parent[name][0], len(block)) for name in ("subroot", "root")
            ]
            witnesses = tree.witnesses(parent["witness"][0].values)
            return pa.table(
                [*block.drop(["block"]).columns, *roots, witnesses], arrow_schema
            )

        parents = parent_tier.selectExpr(
            "tree AS tree", "position AS block", *_PROOF_SCHEMA.names
        )
        return (
            self._blocks(tier)
            .cogroup(parents.groupBy(*_BLOCK_KEY))
            .applyInArrow(prove_block, schema)
        )

    def _blocks(self, tier: DataFrame) -> GroupedData:
        block_id = shiftright("position", self.block_height)
        return tier.withColumn("block", block_id).groupBy(*_BLOCK_KEY)

    def _root(self, block: pa.Table) -> pa.Table:
        """Return the block's root as a node of the next tier."""
        _, root = self._appended(block.sort_by("position"))
        (first_row,) = block.slice(0, 1).to_pylist()
        n_blocks = (first_row["size"] - 1 >> self.block_height) + 1
        node = {
            "tree": first_row["tree"],
            "position": first_row["block"],
            "size": n_blocks,
            "digest": root,
        }
        return pa.Table.from_pylist([node])

    def _appended(self, block: pa.Table) -> tuple[MerkleTree, str]:
        # A partial last block is built to the same height as the preceding blocks.
        tree = MerkleTree(min(self.block_height, _height(block["size"][0].as_py())))
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        return tree, tree.close()


def _tree_key() -> Column:
    """Return the language's tree key. The prefix separates empty from null and preserves order."""
    return coalesce(concat(lit("="), "lang"), lit("")).cast("binary")


def _build_leaves(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    columns = {"tree": _tree_key(), "digest": leaf_hash()} | extra_columns
    return docs.select(
        "doc_id", "lang", *(value.alias(name) for name, value in columns.items())
    )


def _build_tiers(
    leaves: DataFrame, forest: _MerkleForest
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build the tiers of the per-language trees and of the top-level tree over their subroots."""
    leaf_tiers = forest.grow(leaves, ["doc_id", "digest"])
    subroots = leaf_tiers[-1].selectExpr("X'' AS tree", "tree AS language", "digest")
    return leaf_tiers, forest.grow(subroots, ["language"])


def _build_proofs(
    leaves: DataFrame, forest: _MerkleForest, extra_columns: Sequence[str] = ()
) -> DataFrame:
    leaf_tiers, subroot_tiers = _build_tiers(leaves, forest)
    empty_witness = array().cast(from_arrow_schema(_PROOF_SCHEMA)["witness"].dataType)
    root_proof = {
        "subroot": col("digest"),
        "root": col("digest"),
        "witness": empty_witness,
    }
    language_proofs = forest.prove(
        subroot_tiers, subroot_tiers[-1].withColumns(root_proof)
    ).selectExpr(
        "language AS tree", "0L AS position", "digest AS subroot", "root", "witness"
    )
    proofs = forest.prove(leaf_tiers, language_proofs).withColumnRenamed(
        "digest", "leaf"
    )
    return proofs.select(
        "doc_id", "lang", "position", "leaf", *_PROOF_SCHEMA.names, *extra_columns
    )


def _height(size: int) -> int:
    return max(size - 1, 0).bit_length()


def _assign_positions(
    nodes: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add each node's ``position`` in its ``tree`` and the tree's ``size``; return the max size too.

    Nodes are sorted into balanced range partitions and numbered within each one, so the per-tree
    window only has to sum partition counts.
    """
    # Checkpoint before sorting, which samples its input, and after, to pin partition boundaries.
    sorted_nodes = checkpoint(nodes).orderBy("tree", *order_by)
    indexed = checkpoint(sorted_nodes.withColumn("row", monotonically_increasing_id()))
    indexed = indexed.withColumn("slice", shiftright("row", _ROW_BITS))
    partition_stats = indexed.groupBy("tree", "slice").agg(
        F.min("row").alias("first"), count("*").alias("n")
    )
    tree_window = Window.partitionBy("tree")
    preceding_window = tree_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = coalesce_zero(F.sum("n").over(preceding_window)) - col("first")
    totals = {"shift": offset, "size": F.sum("n").over(tree_window)}
    offsets = checkpoint(partition_stats.withColumns(totals).drop("first", "n"))
    positioned = indexed.join(offsets, ["tree", "slice"]).withColumn(
        "position", expr("row + shift")
    )
    return (
        positioned.drop("row", "slice", "shift"),
        offsets.agg(F.max("size")).first()[0] or 0,
    )
