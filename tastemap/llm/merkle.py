"""Merkle manifest of a dataset: one root for all rows, and a witness that ties each row to it.

Rows are leaves of one tree for each value of a column; the roots of these
trees are the leaves of a last tree. Inside a tree two neighbouring nodes
become one until one is left; a last node without a neighbour rises alone.

A tree is built in aligned blocks of consecutive leaves. A block appends its
leaves one by one to open subtrees, and each time a subtree meets its sibling
the witnesses of all leaves below grow by one digest. The roots of the blocks
are then appended in the same way, so no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.operators.ordering import ranked
from tastemap.session import stage_table

# A block holds at most 2 ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 12
WITNESS_TYPE = "array<struct<digest:string,before:boolean>>"
_WITNESS_ARROW = pa.list_(pa.struct([("digest", pa.string()), ("before", pa.bool_())]))


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of a row's values, each as its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def append_nodes(digests: list[str], height: int) -> tuple[str, np.ndarray]:
    """Root of a tree of ``height`` levels, and each node's sibling at each level (rows are levels).

    A node without a sibling has an empty one. ``2 ** height`` must be at
    least the number of nodes.
    """
    siblings = np.full((height, len(digests)), "", object)
    waiting: list[tuple[int, int, str]] = []  # open subtrees: level, first node, digest

    def join_sibling(level: int, first: int, digest: str, end: int) -> tuple[int, str]:
        _, left, sibling = waiting.pop()
        siblings[level, left:first] = digest
        siblings[level, first:end] = sibling
        return left, _hash(sibling + digest)

    for node, digest in enumerate(digests):
        level, first = 0, node
        while waiting and waiting[-1][0] == level:
            first, digest = join_sibling(level, first, digest, node + 1)
            level += 1
        waiting.append((level, first, digest))
    level, first, digest = waiting.pop()
    for rising in range(level, height):
        if waiting and waiting[-1][0] == rising:
            first, digest = join_sibling(rising, first, digest, len(digests))
        else:
            digest = _hash(digest)
    return digest, siblings


def _height(nodes: pa.Table, block_levels: int) -> int:
    return min(nodes.column("levels")[0].as_py(), block_levels)


def _block_root(nodes: pa.Table, block_levels: int) -> pa.Table:
    nodes, height = nodes.sort_by("place"), _height(nodes, block_levels)
    first = nodes.slice(0, 1)
    root, _ = append_nodes(nodes.column("digest").to_pylist(), height)
    levels = first.column("levels")[0].as_py() - height
    return pa.table([first.column("tree"), first.column("block"), pa.array([levels], pa.int32()), [root]], ["tree", "place", "levels", "digest"])


def _block_witnesses(nodes: pa.Table, block_levels: int) -> pa.Table:
    nodes, height = nodes.sort_by("place"), _height(nodes, block_levels)
    root, siblings = append_nodes(nodes.column("digest").to_pylist(), height)
    places = nodes.column("place").to_numpy()
    before = (places[:, None] >> np.arange(height)) & 1 == 1
    steps = pa.StructArray.from_arrays([pa.array(siblings.T.ravel(), pa.string()), pa.array(before.ravel())], ["digest", "before"])
    witness = pa.ListArray.from_arrays(np.arange(nodes.num_rows + 1, dtype=np.int32) * height, steps)
    root_column = pa.array([root] * nodes.num_rows, pa.string())
    return nodes.append_column("root", root_column).append_column("witness", witness.cast(_WITNESS_ARROW))


def _grow(nodes: DataFrame, height: int, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with the ``root`` and ``witness`` of their tree, and one row for each tree with its root.

    ``nodes`` have ``tree``, ``place`` (from 0), ``levels`` (of the tree) and ``digest``; no tree is higher than ``height``.
    """
    nodes = nodes.withColumn("block", F.shiftright("place", block_levels))
    blocks = nodes.groupBy("tree", "block")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    witnessed = blocks.applyInArrow(lambda block: _block_witnesses(block, block_levels), f"{schema}, root string, witness {WITNESS_TYPE}")
    roots = blocks.applyInArrow(lambda block: _block_root(block, block_levels), "tree string, place bigint, levels int, digest string")
    roots = stage_table(roots, "block-roots")
    if height <= block_levels:
        return witnessed.drop("block"), roots
    above, tops = _grow(roots, height - block_levels, block_levels)
    above = above.select("tree", F.col("place").alias("block"), F.col("root").alias("top"), F.col("witness").alias("rest"))
    joined = witnessed.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "rest"))
    return joined.withColumn("root", F.col("top")).drop("block", "top", "rest"), tops


def _placed(nodes: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Numbers the nodes of each tree in order; also the levels of the highest tree."""
    numbered = ranked(nodes, ["tree", *order], "position", start=0)
    trees = numbered.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    levels = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0).cast("int")
    trees = stage_table(trees.select("tree", "first", levels.alias("levels")), "trees")
    placed = numbered.join(trees, "tree").withColumn("place", F.col("position") - F.col("first")).drop("position", "first")
    return placed, trees.agg(F.max("levels")).first()[0] or 0


def build_manifest(leaves: DataFrame, tree: str, order: list[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every leaf with the ``subroot`` of its tree, the ``root`` of all trees and its ``witness``.

    ``leaves`` have a ``leaf`` digest. Those with the same value of the column
    ``tree`` form one tree (null is a value and comes first), in the order of
    the columns ``order``, nulls first; rows equal in these follow their digest.
    All columns stay; ones named like a result column are replaced. An empty
    table gives an empty manifest.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    name = F.coalesce(F.concat(F.lit("1"), F.col(tree).cast("string")), F.lit("0"))
    by = [F.col(c).alias(f"order{i}") for i, c in enumerate(order)]
    nodes = leaves.select(name.alias("tree"), *by, F.col("leaf").alias("digest"), F.struct(*kept).alias("row"))
    placed, height = _placed(nodes, [f"order{i}" for i in range(len(order))] + ["digest"])
    witnessed, subroots = _grow(placed.select("tree", "place", "levels", "digest", "row"), height, block_levels)

    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops, height = _placed(tops, ["name"])
    tops, _ = _grow(tops, height, block_levels)
    tops = tops.select(F.col("name").alias("tree"), F.col("root").alias("top"), F.col("witness").alias("rest"))
    return witnessed.join(tops, "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("witness", "rest").alias("witness")
    )


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with a witness; it equals the manifest's only if the leaf is unchanged."""
    step = lambda node, s: F.sha2(F.when(s["before"], F.concat(s["digest"], node)).otherwise(F.concat(node, s["digest"])), 256)
    return F.aggregate(witness, leaf, step)


def witness_digest(witness: Column) -> Column:
    """SHA-256 (hex) of all digests of a witness, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: s["digest"]), ""), 256)
