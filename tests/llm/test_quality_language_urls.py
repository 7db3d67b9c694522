"""Quality rules, the learned classifiers and the URL filter on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm import language_id, quality_classifier, quality_rules, url_filter

GOOD = "the river ran past the old mill and children played near water while evening came slowly over quiet fields".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(GOOD) + rng.choice("abcdefghij") for _ in range(n))


def test_measures_match_brute_force(spark):
    texts = [None, "", " \n\t", prose(1, 80), "a b c a b c\na b c\n\na b c", "é*ü #x\ny", prose(2, 60) + "\n" + prose(2, 60),
             " ".join(["$$$ x"] * 60), "\x1cword one " * 40, prose(3, 30_000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, quality_report string")
    judged, name = quality_rules.judge_quality(docs, text="quality_report")
    assert name != "quality_report"
    for r in judged.select("doc_id", f"{name}.*").collect():
        text = texts[r.doc_id] or ""
        words = text.encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        hit = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(hit), failed), r
    kept = {r.doc_id for r in judged.where(F.col(name)["kept"]).collect()}
    assert kept == {3, 9}
    assert quality_rules.keep_good(docs.limit(0), "quality_report").count() == 0


def test_clean_texts_of_other_scripts_stay(spark):
    # Made-up words from letters of each script.
    def text(letters, size, n=80):
        rng = random.Random(letters)
        return " ".join("".join(rng.choices(letters, k=size)) for _ in range(n))
    cyrillic, han, thai = "абвгдежзиклмнопрст", "天地人山水火木金土日月星雨雪風花", "กขคงจฉชซดตถทนบปผพมยรลวสหอ"
    texts = [text(cyrillic, 6) + " NATO", text(han, 30), text(thai, 45), text(cyrillic, 25),
             text(cyrillic.upper(), 6), text("abcdefghijk0123456789", 60), text(han, 5) + " " + "x1y2" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged, name = quality_rules.judge_quality(docs)
    got = {r.doc_id: r.failed_rule for r in judged.select("doc_id", f"{name}.*").collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 4: "shouting", 5: "odd_word_length", 6: "odd_word_length"}


def test_compression_separates_held_out_texts(spark):
    noise = lambda seed: " ".join(random.Random(seed).choice(["###", "%%%", "!!", "&&&"]) + w.upper() for w in prose(seed, 90).split())
    rows = [(i, prose(i, 90) if i % 2 else noise(i), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = quality_classifier.fit(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"), "doc_id", "text", "quality")
    scored = docs.withColumn("score", quality_classifier.score(F.col("text"), model)).where("doc_id >= 200").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.3) == bool(r.quality) for r in scored if r.quality is not None) >= 195


def test_languages_of_held_out_texts(spark):
    stems = {"en": "the and with that ough", "de": "der und mit dass sch", "fr": "les et avec que eaux", "es": "los y con que ción"}
    def text(lang, seed):
        rng = random.Random(f"{lang}{seed}")
        return " ".join(rng.choice(stems[lang].split()) + rng.choice(stems[lang].split()) for _ in range(40))
    rows = [(i, text(lang, i), lang) for i in range(60) for lang in stems]
    docs = spark.createDataFrame(rows + [(99, None, "en"), (99, "12 !", "en"), (99, "", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 30"), "doc_id", "text", "lang")
    found = docs.where("doc_id >= 30").withColumn("found", language_id.predict(F.col("text"), model)).collect()
    assert {r.found.lang for r in found if r.doc_id == 99} == {"und"}
    assert all(r.found.lang == r.lang for r in found if r.doc_id != 99)


def test_blocks_reach_aliases_but_allow_takes_precedence(spark):
    rules = (url_filter.UrlRule("bad.com", "/", "block"), url_filter.UrlRule("good.com", "/", "allow"),
             url_filter.UrlRule("bad.com", "/ok/", "allow"))
    urls = ["http://Sub.BAD.com/x", "http://a.com/1", "http://www.a.com/1/?utm_source=q#top", "http://b.com/2", "https://good.com/2",
            "http://bad.com/ok/3", "http://notbad.com/", "no scheme", None, "http://a.com/1"]
    links = [("http://a.com/1", "http://sub.bad.com/x"), ("http://b.com/2", "http://sub.bad.com/y"), ("http://b.com/2", "http://good.com/2")]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, spark.createDataFrame(links, "url string, target string"), rules).collect()}
    assert got == {urls[0]: ("bad.com/", "block"), urls[1]: (None, "block"), urls[2]: (None, "block"), urls[3]: (None, "allow"),
                   urls[4]: ("good.com/", "allow"), urls[5]: ("bad.com/ok/", "allow"), urls[6]: (None, "allow"),
                   urls[7]: (None, "allow"), None: (None, "allow")}


def test_links_in_pages(spark):
    html = '<link href="/c" rel=canonical><META http-equiv="refresh" content="0; url=//x.org/d">'
    page = spark.createDataFrame([("http://a.com/b", html), ("http://a.com/", None)], "url string, html string")
    found = [r[0] for r in page.select(url_filter.page_links(F.col("url"), F.col("html"))).collect()]
    assert found[0] == ["http://a.com/c", "http://x.org/d"] and not found[1]


def test_relative_links_start_from_the_page_folder(spark):
    html = '<link rel="canonical" href="%s"><meta http-equiv=refresh content="0; url=%s">'
    rows = [("http://a.com/x/y/p.html?q=1", html % ("../a", "new.html")), ("http://a.com", html % ("./b/", "../../c?u=http://z.org/")),
            ("http://a.com/x/p", html % ("?page=2", "mailto:me")), ("no scheme", html % ("a", "b"))]
    found = [r[0] for r in spark.createDataFrame(rows, "url string, html string").coalesce(1)
             .select(url_filter.page_links(F.col("url"), F.col("html"))).collect()]
    assert found == [["http://a.com/x/a", "http://a.com/x/y/new.html"], ["http://a.com/b/", "http://a.com/c?u=http://z.org/"],
                     ["http://a.com/x/p?page=2"], []]
