"""Merkle manifest of a dataset: one root digest vouches for every row.

Rows are the leaves of one tree for each group.  Every eight successive nodes
have a parent, the digest of theirs, until one node is left; the roots of the
groups are the leaves of a last tree.  A row's proof is the digests beside its
path to the root.

Trees are persistent: a changed leaf makes a new version that copies the leaf's
ancestors only and shares all other nodes.  Tasks build aligned blocks of 512
leaves and their versions; the blocks' roots are the leaves of the next tree up,
which is built in the same way, so no task ever holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import materialize

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

PATH = "array<struct<before: string, after: string>>"


def leaf(*columns: Column | str) -> Column:
    """Digest of a row: each value with its length in bytes before it, or a dash for null."""

    def written(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[written(c) for c in columns]).cast("binary"), 256)


def digest_of(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode("ascii")).hexdigest()


class Node(NamedTuple):
    """A node that never changes, so versions can share it."""

    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(digest_of(c.digest for c in children), children)


def grow(digests: list[str], levels: int) -> Node:
    """The tree over ``digests``, at most ``FANOUT ** levels`` leaves."""
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    (root,) = nodes
    return root


def turns(place: int, levels: int) -> list[int]:
    """Which child to take on each level from the root to the leaf at ``place``."""
    return [place // FANOUT**level % FANOUT for level in reversed(range(levels))]


def changed_version(node: Node, way: list[int], digest: str) -> Node:
    """The tree with another digest in one leaf; only the leaf's ancestors are new nodes."""
    if not way:
        return Node(digest)
    at, *rest = way
    copy = changed_version(node.children[at], rest, digest)
    return parent((*node.children[:at], copy, *node.children[at + 1 :]))


def siblings(node: Node, way: list[int]) -> list[dict[str, str]]:
    """Digests before and after the path in each run of children, from the leaf upwards."""
    path = []
    for at in way:
        digests = [c.digest for c in node.children]
        path.append({"before": "".join(digests[:at]), "after": "".join(digests[at + 1 :])})
        node = node.children[at]
    return path[::-1]


def fold(digest: str, path: list[dict[str, str]]) -> str:
    """The root that a node gives with the siblings on its path."""
    for step in path:
        digest = digest_of((step["before"], digest, step["after"]))
    return digest


def levels_in_block(size: int) -> int:
    """Levels that a block folds: all of a tree that fits into one, else as many as a block has."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's place ``at`` among the rows of its tree, by ``order``, and their number ``size``.

    Sorted ranges are numbered where they lie; a table with one row for each range
    and tree tells how many rows come before.
    """
    numbered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = materialize(numbered.withColumn("number", F.monotonically_increasing_id()))
    # The upper bits of the number tell the partition.
    numbered = numbered.withColumn("part", F.shiftright("number", 33))
    ranges = numbered.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    ranges = ranges.select(
        "tree", "part", "first", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("earlier"), F.sum("rows").over(tree).alias("size")
    )
    at = F.col("number") - F.col("first") + F.col("earlier")
    return numbered.join(ranges, ["tree", "part"]).select(*rows.columns, at.alias("at"), "size")


def _by_block(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).groupBy("tree", "block")


def _tree_of(nodes: pa.Table) -> tuple[Node, int]:
    levels = levels_in_block(nodes["size"][0].as_py())
    return grow(nodes["digest"].to_pylist(), levels), levels


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The nodes ``BLOCK_LEVELS`` levels up, as leaves of the next tree."""

    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        root, _ = _tree_of(nodes)
        size = nodes["size"][0].as_py()
        return pa.table({"tree": nodes["tree"][:1], "at": nodes["block"][:1], "size": [-(-size // BLOCK)], "digest": [root.digest]})

    return _by_block(nodes.select("tree", "at", "size", "digest")).applyInArrow(build, "tree string, at long, size long, digest string")


def _paths(nodes: DataFrame) -> DataFrame:
    """``tree``, ``at``, ``path`` and ``root`` of every node: what lies beside its way up, and where that ends."""
    blocks = materialize(_block_roots(nodes))
    if blocks.where("size > 1").take(1):
        above = _paths(blocks)
    else:
        above = blocks.select("tree", "at", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))

    def build(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        tree, levels = _tree_of(nodes)
        upper = above["path"][0].as_py()
        paths = [siblings(tree, turns(i, levels)) + upper for i in range(len(nodes))]
        path_type = above.schema.field("path").type
        return pa.table({"tree": nodes["tree"], "at": nodes["at"], "path": pa.array(paths, path_type), "root": above["root"].take([0] * len(nodes))})

    above = above.withColumnRenamed("at", "block").groupBy("tree", "block")
    below = _by_block(nodes.select("tree", "at", "size", "digest"))
    return below.cogroup(above).applyInArrow(build, f"tree string, at long, path {PATH}, root string")


def prove(rows: DataFrame, group: Column | str, key: Column | str, leaf: Column | str, changed: Column | str) -> DataFrame:
    """Roots and proofs of all rows, and the root of each row's own version.

    ``leaf`` is a row's digest when the manifest was made, ``changed`` its digest now,
    or null where nothing changed.  Leaves of a ``group`` are in the order of ``key``
    (null first; equal keys by digest), groups in the order of their UTF-8 bytes, null
    first.  Returns ``key, leaf, subroot, root, proof_sha256, folded_root``:
    the roots of the group and of the dataset, the digest of all siblings from
    the leaf to the root, and the root that follows from the row as it is now and those siblings,
    which equals ``root`` only for an unchanged row.  An empty table gives no rows.
    """
    group, key, leaf, changed = (F.col(c) if isinstance(c, str) else c for c in (group, key, leaf, changed))
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    # Stored first, as sorting into ranges reads its input twice, and only the digests are needed of a row.
    digests = materialize(rows.select(tree.alias("tree"), key.alias("key"), leaf.alias("digest"), changed.alias("changed")))
    leaves = _placed(digests, "key", "digest")
    blocks = materialize(_block_roots(leaves))
    within = materialize(_paths(blocks))
    # The groups' roots are the leaves of one more tree.
    subroots = within.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    placed = materialize(_placed(subroots, "group"))
    top = placed.join(_paths(placed), ["tree", "at"]).select(F.col("group").alias("tree"), F.col("path").alias("top"), F.col("root").alias("all"))
    above = within.join(top, "tree").select("tree", F.col("at").alias("block"), F.concat("path", "top").alias("path"), F.col("root").alias("subroot"), F.col("all").alias("root"))

    def build(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        tree, levels = _tree_of(nodes)
        upper = above["path"][0].as_py()
        shared = digest_parts(upper)
        root = above["root"][0].as_py()
        proofs, folded = [], []
        for place, digest in enumerate(nodes["changed"].to_pylist()):
            way = turns(place, levels)
            proofs.append(digest_of((*digest_parts(siblings(tree, way)), *shared)))
            folded.append(root if digest is None else fold(changed_version(tree, way, digest).digest, upper))
        same = [0] * len(nodes)
        return pa.table(
            {
                "key": nodes["key"],
                "leaf": nodes["digest"],
                "subroot": above["subroot"].take(same),
                "root": above["root"].take(same),
                "proof_sha256": proofs,
                "folded_root": folded,
            }
        )

    schema = f"key {leaves.schema['key'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _by_block(leaves).cogroup(above.groupBy("tree", "block")).applyInArrow(build, schema)


def digest_parts(path: list[dict[str, str]]) -> list[str]:
    """All siblings on a path, from the leaf to the root and from left to right."""
    return [step[side] for step in path for side in ("before", "after")]
