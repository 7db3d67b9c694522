"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows are the leaves of one tree per group, ordered by key. In a tree, every
``FANOUT`` consecutive nodes (the last run may be shorter) become their digest,
until one node is left. The groups' roots, ordered by group, are the leaves of a last
tree, whose root stands for the whole dataset. A row's proof lists the other nodes
of each run on its way up, so anyone can check the row against the root alone.

Trees are cut into superblocks of ``FANOUT ** DEPTH`` consecutive nodes. On the way up each
superblock is reduced to its top node; the tops form the next, far smaller table. On
the way down each superblock's nodes are cogrouped with the one proof of its top.
There its inner levels are rebuilt, both parts of every proof are joined, and the row
is folded to the root. A task holds one superblock, however large a group is.

A null key comes first, a null group is a group of its own, and rows repeated with
one key are leaves each. An empty table has no root and gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tidemark.llm.tables import stored

FANOUT = 8
DEPTH = 4               # levels of a superblock, which has FANOUT ** DEPTH leaves


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def fold(leaf: str, proof: list[str]) -> str:
    """The root that ``leaf`` and its proof lead to.

    A step of a proof is the node's place in its run, one digit, then the digests of
    the run's other nodes.
    """
    for step in proof:
        cut = 1 + 64 * int(step[0])
        leaf = digest(step[1:cut], leaf, step[cut:])
    return leaf


def _levels(nodes: list[str], whole: bool, depth: int) -> list[list[str]]:
    """All levels of a superblock; one that is the whole tree ends as soon as one node is left."""
    levels = [nodes]
    while len(levels[-1]) > 1 or not whole and len(levels) <= depth:
        last = levels[-1]
        levels.append([digest(*last[i:i + FANOUT]) for i in range(0, len(last), FANOUT)])
    return levels


def _steps(nodes: list[str]) -> list[str]:
    """The proof step of every node of one level."""
    steps = []
    for first in range(0, len(nodes), FANOUT):
        run = nodes[first:first + FANOUT]
        steps += [str(i) + "".join(run[:i] + run[i + 1:]) for i in range(len(run))]
    return steps


def _top(block: pd.DataFrame, depth: int) -> pd.DataFrame:
    """The node that a superblock becomes in the next table."""
    block = block.sort_values("at")
    first, leaves = block.iloc[0], FANOUT ** depth
    top = _levels(block["node"].tolist(), first["size"] <= leaves, depth)[-1][0]
    return pd.DataFrame({"tree": [first["tree"]], "at": [first["block"]], "size": [-(-first["size"] // leaves)], "node": [top]})


def _prove(block: pd.DataFrame, above: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Proofs of a superblock's nodes from that of its top, and the root that each node's ``found`` leads to."""
    block = block.sort_values("at")
    outer = above.iloc[0]
    levels = _levels(block["node"].tolist(), block["size"].iloc[0] <= FANOUT ** depth, depth)
    steps = [_steps(level) for level in levels[:-1]]
    tail = list(outer["proof"])
    proofs = [[level[i // FANOUT ** j] for j, level in enumerate(steps)] + tail for i in range(len(block))]
    return block.assign(proof=proofs, subroot=outer["subroot"], root=outer["root"],
                        folded_root=[fold(x, p) for x, p in zip(block["found"], proofs)])


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, each node's place in its ``tree`` by ``order``, and ``size``, the nodes of that tree.

    Rows are sorted over all partitions. A partition holds one run of each of its
    trees, and the runs' lengths give every run its offset.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id()), "merkle_sorted").withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = stored(rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
                  .select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("n").over(tree).alias("size")), "merkle_runs")
    return stored(rows.join(runs, ["tree", "part"])
                  .select(*nodes.columns, (F.col("row") + F.col("shift")).alias("at"), "size"), "merkle_nodes")


def _blocks(nodes: DataFrame, depth: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / FANOUT ** depth))


def _climb(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """Tables of nodes from ``nodes`` up to the one root of each tree."""
    tables, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(tables) == 1 or largest > 1:
        tops = _blocks(tables[-1], depth).select("tree", "block", "at", "size", "node").groupBy("tree", "block")
        tables.append(stored(tops.applyInPandas(lambda block: _top(block, depth), "tree string, at long, size long, node string"), "merkle_tops"))
        largest = -(-largest // FANOUT ** depth)
    return tables


def _descend(tables: list[DataFrame], above: DataFrame, depth: int) -> DataFrame:
    """Proofs of the nodes of the lowest table, given those of the highest (``tree``, ``at``, ``proof``, roots)."""
    for nodes in reversed(tables[:-1]):
        nodes = _blocks(nodes if "found" in nodes.columns else nodes.withColumn("found", F.col("node")), depth)
        schema = StructType(list(nodes.schema.fields))
        for name, kind in (("proof", ArrayType(StringType())), *((c, StringType()) for c in ("subroot", "root", "folded_root"))):
            schema = schema.add(name, kind)
        outer = above.select("tree", F.col("at").alias("block"), "proof", "subroot", "root")
        above = (nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
                 .applyInPandas(lambda block, top: _prove(block, top, depth), schema))
    return above


def prove(rows: DataFrame, key: str, group: str, leaf: Column, found: Column | None = None,
          depth: int = DEPTH) -> DataFrame:
    """One row per row: ``key``, ``leaf``, ``proof``, ``subroot``, ``root``, ``folded_root`` and ``verified``.

    ``leaf`` is the digest that the manifest holds. ``found`` is the digest of the row
    as it was received, by default the same; ``folded_root`` is what it leads to, and
    ``verified`` says whether that is the manifest's root. ``depth`` sets the size of
    superblocks; results don't depend on it.
    """
    leaves = stored(rows.select(F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                                leaf.alias("node"), (leaf if found is None else found).alias("found"),
                                F.monotonically_increasing_id().alias("id")), "merkle_leaves")
    groups = _climb(_numbered(leaves, "key", "node", "id"), depth)
    roots = _climb(_numbered(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name"), depth)
    nothing = F.array().cast("array<string>")
    top = roots[-1].select("tree", "at", nothing.alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    above = _descend(roots, top, depth).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof",
                                        F.col("node").alias("subroot"), "root")
    return _descend(groups, above, depth).select(F.col("key").alias(key), F.col("node").alias("leaf"), "proof", "subroot", "root", "folded_root",
                                          (F.col("folded_root") == F.col("root")).alias("verified"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's run up to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64 * FANOUT)), ""), 256)
