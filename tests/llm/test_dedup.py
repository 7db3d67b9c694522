"""Exact and near deduplication on small made-up documents."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidemark.llm import exact_dedup, near_dedup
from tidemark.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, __key string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = " ".join(words(1, 5000)) + ".\n"
    rows = [(1, "Same text"), (2, "same TEXT"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, long_text), (8, long_text.upper()),
            (9, long_text + "x"), (9, long_text + "x"), (None, "Same text"), (None, "alone")]
    return spark.createDataFrame([(*r, "s", "clash") for r in rows], SCHEMA)


def test_equal_texts_form_one_group(odd_docs):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    rows = odd_docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(lower(r.text), []).append(-1 if r.doc_id is None else r.doc_id)
    got = exact_dedup.exact_groups(odd_docs).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids) and (-1 if r.keep_id is None else r.keep_id) == max(ids)


def test_one_row_of_each_group_stays(odd_docs):
    docs = odd_docs.withColumnsRenamed({"source": "own", "__key": "print"})
    kept = exact_dedup.keep_one(docs)
    assert kept.columns == ["doc_id", "text", "own", "print"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 4, 6, 8, 9]


def test_near_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "One  two", 5: "one two three"}
    for group in range(12):
        base = words(group + 10, 60 + 40 * group)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 12)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts[len(texts)] = " ".join(copy)
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in texts}
    def root(i):
        return i if parent[i] == i else root(parent[i])
    for a in texts:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    docs = spark.createDataFrame(list(texts.items()) + [(None, texts[20])], "doc_id long, text string")
    got = near_dedup.near_groups(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)
    stay = near_dedup.keep_one(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect() if r.doc_id is not None) == sorted({root(i) for i in texts})


def test_texts_of_one_key_are_judged_apart(spark):
    long = [" ".join(words(i, 80)) for i in range(3)]
    # Made-up rows: one key with two texts, one of them twice, and a near copy under another key.
    rows = [(1, long[0], "a"), (1, long[1], "a"), (1, long[1], "a"), (2, long[1] + " end", "b"), (None, long[2], "c"), (None, long[2], "c"), (3, None, None), (3, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, own string")
    kept = near_dedup.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, long[0]), (1, long[1]), (0, long[2]), (3, "")])


def test_groups_of_heavily_edited_copies_match_brute_force(spark):
    rng = random.Random(9)
    base, texts = words(3, 150), []
    for i in range(240):
        copy = list(base)
        for _ in range(rng.randrange(0, 26)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.choice([0, 1, 1, 2])] = [f"w{rng.random()}"] * rng.choice([0, 1, 1])
        texts.append(" ".join(copy))
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = near_dedup.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(set(label)) > 20 and {r.doc_id: r.component_id for r in got} == dict(enumerate(label))


def test_copies_edited_apart_are_not_paired_with_each_other(spark, monkeypatch):
    rng = random.Random(4)
    base, texts = words(6, 150), []
    for _ in range(300):
        copy = list(base)
        for at in rng.sample(range(0, 150, 6), 6):    # too far from each other, not from the base
            copy[at] = f"w{rng.randrange(40)}"
        texts.append(" ".join(copy))
    pairs, write = [], near_dedup.stored

    def counted(df, name):
        out = write(df, name)
        if name == "near_dedup_pairs":
            pairs.append(out.count())
        return out

    monkeypatch.setattr(near_dedup, "stored", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_dedup.near_groups(docs).count() == 300
    # Each text meets at most one hub in each band; after that, only linked texts become a pair.
    assert pairs[0] <= near_dedup.BINS // near_dedup.BAND * len(texts) and sum(pairs[1:]) == 0


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert exact_dedup.exact_groups(none).count() == 0
    assert near_dedup.near_groups(none).count() == 0
