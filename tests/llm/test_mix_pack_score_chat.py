"""Mixing, packing, language-model scores and chat windows on made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import chat_format, ngram_scoring, packing, source_mixing
from tidemark.session import BATCH_BYTES, TEXT_BATCH_BYTES


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame(rows + [(900, None, "b"), (5, "x y", "a")], "doc_id long, text string, source string")
    report = source_mixing.mixing_report(docs).withColumnRenamed("doc_id", "id").collect()
    assert len(report) == len(rows) + 2 and all(r.taken <= 2 * r.size for r in report)
    taken, target, size = defaultdict(int), {}, sum(r.size for r in report)
    for r in report:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert abs(sum(target.values()) - 1.5 * size) < 1e-6 * size
    assert all(t <= 2 * s + 1e-9 and abs(taken[s] - t) <= 0.02 * t for s, t in target.items())
    mixed = source_mixing.mix(docs.selectExpr("*", "doc_id as key", "'x' as __block", "1 as shard"))
    assert mixed.columns == [*docs.columns, "key", "__block", "shard"] and mixed.where("__block <> 'x' or shard <> 1").isEmpty()
    copies = Counter(r.doc_id for r in mixed.collect())
    assert sum(copies.values()) == sum(len(r.shards) for r in report)
    assert source_mixing.mixing_report(docs.limit(0)).count() == 0


def test_hypergeometric_draws_follow_the_distribution(spark):
    n, k, m = 50, 20, 15
    u = (F.col("id") + 0.5) / 10_000
    got = Counter(r[0] for r in spark.range(10_000).select(source_mixing.hypergeometric(F.lit(n), F.lit(k), F.lit(m), u)).collect())
    for x in range(m + 1):
        assert abs(got[x] / 10_000 - math.comb(k, x) * math.comb(n - k, m - x) / math.comb(n, m)) < 2e-4


def test_pieces_restore_every_text(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    odd = ["a", " ", "  ", "\n", "'s", "é", "漢", " ", "　", ".", "<|endoftext|>", "Word", "7", "’", "\u00a0", "\u2003", "<|", "–"]
    texts = [None, "", " ", *("".join(rng.choices(odd, k=rng.randrange(1, 60))) for _ in range(300)), "long text, " * 9000]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(own[i]) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        parts.sort()
        ends = [a + n for a, n in parts]
        assert [a for a, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_encoder_memory_stays_bounded(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        encoder = packing.TextEncoder(file.read())
    monkeypatch.setattr(packing, "CACHED_UNITS", 2000)
    monkeypatch.setattr(packing, "CACHED_IDS", 20_000)
    sizes = []
    for i in range(60):
        # Curly apostrophes are no white space; no-break spaces and wide gaps are kept apart.
        texts = [f"it’s{i}-{j} a\u00a0b{j % 2 * ' '}  c" + " word" * 50 for j in range(100)]
        raw = np.frombuffer("".join(texts).encode(), np.uint8)
        encoder.encode(raw, np.cumsum([0, *(len(t.encode()) for t in texts)]))
        sizes.append((len(encoder.known), sum(map(len, encoder.ids))))
    assert max(k for k, _ in sizes) < 2500 and max(n for _, n in sizes) < 30_000
    raw = np.frombuffer("it’s here".encode(), np.uint8)
    assert not len(encoder._odd_texts(raw, np.array([0, len(raw)])))


def test_base_score_is_exact_and_the_model_learns_pairs(spark):
    rng = random.Random(6)
    follow = {w: rng.choice("abcdefghij") for w in "abcdefghij"}
    def text():
        w = [rng.choice("abcdefghij")]
        while len(w) < 300:
            w.append(follow[w[-1]] if rng.random() < 0.9 else rng.choice("abcdefghij"))
        return " ".join(w)
    texts = [text() for _ in range(60)] + [None, "", "A never SEEN"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngram_scoring.fit(docs.where("doc_id < 40"))
    count = Counter(w for t in texts[:40] for w in t.split() + [""])
    total = sum(count.values())
    got = {r.doc_id: r for r in ngram_scoring.score(docs, model).collect()}
    for i, t in enumerate(texts):
        w = (t or "").lower().split() + [""]
        base = sum(math.log10((count[x] + 1) / (total + len(count) + 1)) for x in w)
        assert (got[i].n_tokens, got[i].n_known) == (len(w), sum(x in count for x in w))
        assert abs(got[i].base_score - base) < 1e-6 and got[i].score <= 0
    assert sum(got[i].score for i in range(40, 60)) > sum(got[i].base_score for i in range(40, 60))


def test_pairs_seen_once_and_pairs_left_out_of_the_filter_keep_their_counts(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(200)) for _ in range(150)]
    # The first two texts are learned from and the third is not; all its pairs are new.
    texts[:3] = ["left right", "up down", "left down"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    train = docs.where("doc_id < 100 and doc_id <> 2")
    scores = []
    for size in (ngram_scoring.FILTER_BYTES, 30 << 10, 0):
        model = ngram_scoring.fit(train, filter_bytes=size)
        assert model.whole == (size == ngram_scoring.FILTER_BYTES)
        assert len(model.shared.value[0].bits) <= max(size, 1) or model.whole
        scores.append({r.doc_id: r for r in ngram_scoring.score(docs, model).collect()})
    count, pairs = Counter(), Counter()
    for i, t in enumerate(texts[:100]):
        if i != 2:
            w = [None, *t.split(), ""]
            count.update(w)
            pairs.update(zip(w, w[1:]))
    total, distinct = sum(count.values()) - count[None], len(count) - 1

    def near(n):
        j = math.floor(math.log(n) / math.log(1.5) + 1e-9) if n else 0
        return math.sqrt(math.ceil(1.5 ** j) * (math.ceil(1.5 ** (j + 1)) - 1)) if n else 0

    for i, t in enumerate(texts):
        w = [None, *t.split(), ""]
        want = sum(math.log10(min(1, (near(pairs[a, b]) + 1000 * (near(count[b]) + 0.5) / (total + 0.5 * (distinct + 1))) / (near(count[a]) + 1000)))
                   for a, b in zip(w, w[1:]))
        assert abs(scores[2][i].score - want) < 1e-6
        # A filter takes some unseen n-grams for rare ones.
        assert all(abs(s[i].score - want) < 0.02 * abs(want) + 0.5 for s in scores[:2])
        assert all(s[i][:3] == scores[0][i][:3] and abs(s[i].base_score - scores[0][i].base_score) < 1e-6 for s in scores)
    assert scores[0][0].score > scores[0][2].score + 0.1


def test_windows_read_back(spark):
    rng = random.Random(8)
    # Made-up turns with control strings, whole and already escaped.
    bits = ["word ", "</s>", "<\\/s>", "[INST]", "<|im_end|>\n", "<", "[", "\\", "<<SYS>>", "\n", "é", "many words here "]
    rows = [(0, 0, "system", "be kind </s>")] + [(0, i, "assistant" if i % 2 else "user", "w " * rng.randrange(1, 90)) for i in range(1, 60)]
    rows += [(c, i, rng.choice(["user", "assistant", None, "odd\nrole"]), "".join(rng.choices(bits, k=12))) for c in range(1, 30) for i in range(4)]
    rows += [(50, 0, "user", None), (50, 0, "user", None), (None, 1, "assistant", "x"), (51, 0, "assistant", "long " * 5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_windows(turns, budget=400, history=100).cache()
    assert all("be kind" in r.text for r in windows.where("conv_id = 0").collect())
    assert windows.where("conv_id = 0 and repeated > 1").count() > 3
    assert all(chat_format.OPEN in r.text and "</s>" not in r.text and "[INST]" not in r.text for r in windows.collect())
    got = {r.conv_id: r for r in chat_format.read_back(windows).collect()}
    want = defaultdict(list)
    for c, i, role, text in rows:
        want[c].append((i, role or "", text or ""))
    for c, own in want.items():
        own.sort()
        assert [(t.role, t.text) for t in got[c].turns] == [x[1:] for x in own]
        assert got[c].loss_text == "".join(t for _, role, t in own if role == "assistant")


def test_pipeline_sends_long_texts_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n": [batch.num_rows], "bytes": [batch.nbytes]})

    try:
        packed = corpus_pipeline.pack_sequences(spark, docs, "")
        found = docs.mapInArrow(sizes, "n long, bytes long").collect()
        assert sum(r.n for r in found) == 3000 and max(r.bytes for r in found) < 1.1 * TEXT_BATCH_BYTES
        assert packed.agg(F.sum("length")).first()[0] == packed.select("doc_id", "doc_tokens").distinct().agg(F.sum("doc_tokens")).first()[0]
    finally:
        spark.conf.unset(BATCH_BYTES)
