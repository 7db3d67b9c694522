"""License notices and phrases in made-up texts."""

from __future__ import annotations

import random
import re

from tidemark.llm import license_scan
from tidemark.llm.license_scan import NOTICES, PHRASES


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def scanned(spark, texts: list) -> list:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return sorted(license_scan.scan(docs).collect())


def test_phrases_match_plain_search(spark):
    rng = random.Random(4)
    parts = ["MIT license", "mit-LICENSE", "Apache", "license", "general public", "General Public License", "İx", "é", "9", "\n", "mit license1", ""]
    texts = ["_".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(80)] + [None, "", " -- ", "MIT License", "x " * 300_000 + "mit license"]
    for r, text in zip(scanned(spark, texts), texts):
        w = words(text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.phrases.n, sorted(r.phrases.labels)) == (len(w), len(places), sorted(x for _, x in places))
        assert (r.phrases.first, r.phrases.last) == (min(starts, default=None), max(starts, default=None))


def test_whole_notices_are_found_where_they_stand(spark):
    texts = [f"some words before. {notice}! After it" for _, notice in NOTICES]
    for r, (label, notice) in zip(scanned(spark, texts), NOTICES):
        own = [s for s in r.spans if s.share == 1.0 and s.first == 3 and s.last == 2 + len(words(notice))]
        assert label in {s.label for s in own}
        # Licenses with similar names don't answer to each other's notices.
        assert {s.label for s in r.spans} <= {label, "gpl" if label.endswith("gpl") else label}


def test_edited_notices_and_others(spark):
    long = dict((label, text) for label, text in NOTICES if len(text) > 100)["bsd"]
    w = long.split()
    added = " ".join(w[:9] + ["quite", "new"] + w[9:])
    half = " ".join(w[:9])
    apart = half + " filler" * 50 + " " + " ".join(w[9:])
    got = scanned(spark, [added, half, apart, f"{long} {'pad ' * 20}{long}", " ".join(reversed(w)), "Licensed under nothing at all", None])
    assert [len(r.spans) for r in got] == [1, 0, 0, 2, 0, 0, 0]
    assert got[0].spans[0].last == len(words(added)) - 1 and got[0].spans[0].share < 1


def test_repeated_rows_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "Mit license", "a"), (1, "Mit license", "a"), (None, None, None)], "text_id int, text string, row string")
    got = license_scan.scan(docs, "text_id").collect()
    assert sorted((r.text_id or 0, r.phrases.n) for r in got) == [(0, 0), (1, 1), (1, 1)]
    assert license_scan.scan(docs.limit(0), "text_id").count() == 0
