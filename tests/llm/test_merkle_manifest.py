"""Merkle manifests against a plain rebuild of the whole tree; all rows are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm.merkle_manifest import fold, proof_digest, prove, row_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def grow(nodes: list[str], leaves: list[list[int]], siblings: dict[int, str]) -> str:
    """Root of ``nodes``; adds to ``siblings`` what each leaf below a node meets on the way."""
    while len(nodes) > 1:
        up, below = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for j, members in enumerate(leaves[i:i + 8]):
                for leaf in members:
                    siblings[leaf] += "".join(run[:j] + run[j + 1:])
            up.append(digest("".join(run)))
            below.append(sum(leaves[i:i + 8], []))
        nodes, leaves = up, below
    return nodes[0]


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_manifest_matches_plain_tree(spark, depth):
    # Shallow superblocks make trees of several superblocks from few rows.
    sizes = {None: 9, "": 1, "a": 65, "b": 8, "Z": 130, "é": 2, "c": 1}
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7919 % 1009, lang, None if n % 11 == 0 else f"Text É {n}" * (n % 3)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    found = F.when(F.col("doc_id") % 5 == 0, row_digest(F.col("doc_id"), F.lower("text"))).otherwise(leaf)
    got = {r.doc_id: r for r in prove(docs, "doc_id", "lang", leaf, found, depth).withColumn("short", proof_digest(F.col("proof"))).collect()}
    assert len(got) == len(rows)

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, lang, text in sorted(rows, key=lambda r: r[0]):
        groups[lang].append((i, digest(value(i) + value(text))))
    siblings = {i: "" for i in got}
    order = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    subroots = [grow([d for _, d in groups[g]], [[i] for i, _ in groups[g]], siblings) for g in order]
    root = grow(subroots, [[i for i, _ in groups[g]] for g in order], siblings)
    for i, lang, text in rows:
        r = got[i]
        assert (r.subroot, r.root) == (subroots[order.index(lang)], root)
        assert r.short == digest(siblings[i]) and fold(r.leaf, r.proof) == root
        same = i % 5 or text is None or text == text.lower()
        assert r.verified == bool(same) == (r.folded_root == root)


def test_repeated_null_and_missing_rows(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "x"), (None, None)], "k int, g string")
    got = prove(rows, "k", "g", row_digest(F.col("k"), F.col("g"))).collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    one = prove(rows.limit(1), "k", "g", row_digest(F.col("k"), F.col("g"))).first()
    assert one.root == one.subroot == one.leaf and one.proof == []
    assert prove(rows.limit(0), "k", "g", row_digest(F.col("k"), F.col("g"))).count() == 0
