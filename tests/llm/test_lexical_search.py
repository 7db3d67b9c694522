"""Ranked search against scores computed for every pair; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import lexical_search


def terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_rank(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    cut = [(i, Counter(terms(t))) for i, t in docs]
    cut = [(i, c) for i, c in cut if c]
    n, total = len(cut), sum(sum(c.values()) for _, c in cut)
    out = []
    for q, text in queries:
        scores = []
        for i, c in cut:
            m = 10 + 90 * sum(c.values()) * n // total
            score = 0
            for t in set(terms(text)) & set(c):
                df = sum(t in x for _, x in cut)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:top])]
    return out


@pytest.mark.parametrize("held,block_terms", [(400, 30), (2_000_000, 1_000_000)])
def test_search_matches_scores_of_all_pairs(spark, held, block_terms):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "ÀB", "x9", "漢字"]
    text = lambda n: rng.choice([" ", "-", ", "]).join(words[min(int(rng.expovariate(0.08)), 64)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(300)]
    docs += [(1000 + i, docs[i][1].upper()) for i in range(20)] + [(2000, None), (2001, ""), (2002, "_-?")]
    queries = [(i, text(12)) for i in range(15)] + [(20, None), (21, "..."), (22, "nowhere"), (23, docs[5][1]), (24, "W1 w1_w2")]
    got = lexical_search.rank(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                              spark.createDataFrame(queries, "item_id long, text string"), block_terms=block_terms, held=held)
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_rank(docs, queries, 10))


def test_bounds_settle_before_the_lists_end():
    rng = np.random.default_rng(1)
    count, lists = 3000, 4
    docs = np.concatenate([rng.permutation(count) for _ in range(lists)])
    values = np.concatenate([np.sort(rng.integers(1, 10 ** 9, count) // 10 ** (2 * j))[::-1] for j in range(lists)])
    sizes = np.full(lists, count)
    whole = np.bincount(docs, values, count).astype(np.int64)
    found, scores = lexical_search.best_documents(np.arange(lists) * count, sizes, docs, values, count, 10, 0)
    best = np.sort(whole)[-10:]
    assert (np.sort(scores)[-10:] == best).all() and (whole[found] == scores).all()
    assert set(np.flatnonzero(whole >= best[0])) <= set(found)


def test_search_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (None, "a"), (1, "a b")], "doc_id long, text string")
    ask = lambda docs, items: lexical_search.rank(docs, items.withColumnRenamed("doc_id", "item_id")).collect()
    assert ask(none, some) == ask(some, none) == ask(none, none) == []
    assert len(ask(some, some)) == 9
