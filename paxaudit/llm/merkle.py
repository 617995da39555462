"""Merkle manifest of a dataset: one root digest for all rows, a proof for each row.

Rows are the leaves of one tree a group; the groups' roots are the leaves of a last tree. The tree
is persistent: a changed leaf makes a version that copies the leaf's ancestors and shares every
other node. Trees are built in aligned blocks, each within one task. A block learns the path from
its own root to the top once, and its versions go on along that path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import numbered, saved

#: Nodes under one parent, and tree levels that one task builds at once.
ARITY, BLOCK_LEVELS = 8, 3
BLOCK = ARITY**BLOCK_LEVELS
#: Marks a node's own place in the digests of its run.
GAP = "*"


def record_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def parent(digests: str) -> str:
    """Digest of a run of nodes, given as joined text."""
    return hashlib.sha256(digests.encode()).hexdigest()


def height(nodes: int) -> int:
    """Levels above ``nodes`` nodes until one remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


class BlockTree:
    """All nodes above a block of neighbouring nodes, lowest level first."""

    def __init__(self, nodes: list[str], group_size: int):
        self.levels = [nodes]
        for _ in range(min(height(group_size), BLOCK_LEVELS)):
            below = self.levels[-1]
            self.levels.append([parent("".join(below[k : k + ARITY])) for k in range(0, len(below), ARITY)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, at: int) -> list[str]:
        """For each level up to the root, the run of the node's ancestor with a gap in its place."""
        runs = []
        for level in self.levels[:-1]:
            start = at - at % ARITY
            runs.append("".join([*level[start:at], GAP, *level[at + 1 : start + ARITY]]))
            at //= ARITY
        return runs


def copied_nodes(leaf: str, path: list[str]) -> list[str]:
    """A version's own nodes: the changed leaf and its new ancestors. All others stay shared."""
    nodes = [leaf]
    for run in path:
        nodes.append(parent(run.replace(GAP, nodes[-1])))
    return nodes


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK))


def _block_roots(nodes: DataFrame) -> DataFrame:
    """Roots of all blocks of ``nodes(tree, at, node, size)``: the nodes BLOCK_LEVELS higher up."""
    schema = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("node", pa.string()), ("size", pa.int64())])

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree, block, size = (table[c][0].as_py() for c in ("tree", "block", "size"))
        root = BlockTree(table["node"].to_pylist(), size).root
        return pa.Table.from_pylist([{"tree": tree, "at": block, "node": root, "size": -(-size // BLOCK)}], schema)

    blocks = _blocks(nodes.select("tree", "at", "node", "size"))
    return blocks.groupBy("tree", "block").applyInArrow(build, "tree string, at long, node string, size long")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Build all trees to their roots; returns the nodes of every round of blocks, roots last."""
    rounds = [nodes, saved(_block_roots(nodes), "tree-nodes")]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        rounds.append(saved(_block_roots(rounds[-1]), "tree-nodes"))
    return rounds


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Append each node's ``path`` to the top and its ``subroot``, given those of its block's root.

    Nodes with a column ``changed`` also get their ``version``.
    """
    texts, versions = pa.list_(pa.string()), "changed" in nodes.columns

    def walk(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = table.sort_by("at").drop_columns("block")
        rest, subroot = upper["path"][0].as_py(), upper["subroot"][0].as_py()
        tree = BlockTree(table["node"].to_pylist(), table["size"][0].as_py())
        paths = [tree.path(at) + rest for at in range(table.num_rows)]
        if versions:
            copied = [leaf and copied_nodes(leaf, path) for leaf, path in zip(table["changed"].to_pylist(), paths)]
            table = table.append_column("version", pa.array(copied, texts))
        table = table.append_column("path", pa.array(paths, texts))
        return table.append_column("subroot", pa.array([subroot] * table.num_rows, pa.string()))

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema] + ["version array<string>"] * versions
    above = above.select("tree", F.col("at").cast("long").alias("block"), "path", "subroot")  # both sides need one type
    return _blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        walk, ", ".join([*kinds, "path array<string>", "subroot string"]))


def _descend(rounds: list[DataFrame], top: DataFrame) -> DataFrame:
    """Hand the roots' paths down, round by round, to the nodes of the first one."""
    for nodes in rounds[-2:0:-1]:
        top = saved(_paths(nodes, top), "tree-paths")
    return _paths(rounds[0], top)


def prove(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Digest ``leaves(leaf, changed, ...)`` into one tree a ``group``, and these trees into one root.

    Leaves ascend by ``order`` (NULL first, equal values by digest); trees ascend by ``group`` (NULL
    first, then by bytes). Every 8 neighbours have one parent; a last run may be shorter. Appends

    * ``subroot`` and ``root``, the digests of the row's tree and of the dataset,
    * ``path``: the runs of digests from leaf to root, with ``*`` in place of the row's own node,
    * ``version``: the nodes that a ``changed`` leaf digest copies, from the leaf to the changed
      root; NULL where ``changed`` is.

    Repeated rows are leaves of their own. Other columns pass through, except ones with the names
    above or ``tree``, ``at``, ``node`` and ``size``. An empty table gives an empty result.
    """
    leaves = saved(leaves, "leaf-digests").drop("subroot", "root", "path", "version", "tree", "at", "node", "size")
    key = F.coalesce(F.concat(F.lit("1"), F.col(group)), F.lit("0"))
    rows = numbered(leaves.withColumn("tree", key), "tree", [F.asc_nulls_first(order), F.asc("leaf")], "at")
    sizes = rows.groupBy("tree").agg(F.count("*").alias("size"))
    rounds = _grow(rows.join(sizes, "tree").withColumn("node", F.col("leaf")))

    members = rounds[-1].select(F.col("tree").alias("member"), F.col("node").alias("subroot"), F.lit("").alias("tree"))
    members = numbered(members, "tree", [F.asc("member")], "at")
    trees = _grow(members.select("tree", "at", "member", F.col("subroot").alias("node"), F.lit(members.count()).alias("size")))
    root = trees[-1].select("tree", "at", F.array().cast("array<string>").alias("path"), F.col("node").alias("subroot"))
    above = _descend(trees, root).select(F.col("member").alias("tree"), F.lit(0).alias("at"), "path", F.col("node").alias("subroot"))
    top = root.first()
    proved = _descend(rounds, above).withColumn("root", F.lit(top["subroot"] if top else None).cast("string"))
    return proved.drop("tree", "at", "node", "size")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its path give."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.replace(run, F.lit(GAP), node), 256))
