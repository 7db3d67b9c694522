"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of single words and of word pairs are quantised on a logarithmic scale. The
filter keeps one Bloom filter per level of that scale, and an n-gram is entered at
every level up to its own. Probing level after level until one misses gives the
count back, within a factor of ``BASE``. The probability of a word after another is
the pair's share, smoothed with the single word's.

The filter is broadcast, so its size is bounded: beyond ``FILTER_BYTES`` the lowest
levels are left out. N-grams that are this rare are looked up by a join with the table
of all counts. Only the counts that enter the filter are gathered by slice, so its
bound holds for the tasks that build it too. Counting takes in every training text:
beside the model's score, each text gets the score of
plain add-one word frequencies. There, words too rare to be broadcast
(``FREQUENT_WORDS``) are looked up by the same join.

Letters A-Z are lower-cased. Each text ends with an end token; a null text counts as
empty and has that token only. Repeated rows are scored, and learned from, each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.words import WordCutter, mix, small_batches

BASE = 1.5
LEVELS = 64
HASHES = 5
BITS = 10               # per entry; about one probe in a hundred hits by chance
SLICES = 1024           # parts of the filter, by the n-gram's leading bits
FILTER_BYTES = 128 << 20
FREQUENT_WORDS = 1 << 20
PRIOR = 1000.0           # weight of single words against pairs, in counts
GATHERED = 2_000_000    # n-grams counted in a task before they are passed on
#: Keys of the end token and of a text's start. Keys of words are even, others odd.
END, START = np.uint64(0x5851F42D4C957F2C), np.uint64(0x14057B7EF767814F)
_PAIR = np.uint64(0xDA942042E4DD58B5)
_STEP = 0x9E3779B97F4A7C15
#: The count that stands for each level.
TYPICAL = [math.sqrt(math.ceil(BASE ** j) * (math.ceil(BASE ** (j + 1)) - 1)) for j in range(LEVELS)]


class CountFilter:
    """Quantised counts of n-grams from level ``lowest`` on; rarer ones are not in it.

    ``parts`` yields slice, level and packed bits, ``size`` bytes in all.
    """

    def __init__(self, lowest: int, size: int, parts: Iterable[tuple[int, int, bytes]]):
        self.lowest = lowest
        self.bits = np.zeros(max(size, 1), np.uint8)
        self.start = np.zeros((LEVELS, SLICES), np.int64)
        self.size = np.zeros((LEVELS, SLICES), np.uint64)
        at = 0
        for part, level, bits in parts:
            self.bits[at:at + len(bits)] = np.frombuffer(bits, np.uint8)
            self.start[level, part], self.size[level, part] = at, 8 * len(bits)
            at += len(bits)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate count of each n-gram, 0 if it is not in the filter."""
        out, alive = np.zeros(len(keys)), np.arange(len(keys))
        for level in range(self.lowest, LEVELS):
            key = keys[alive]
            part = (key >> np.uint64(54)).astype(np.int64)
            size, start = self.size[level, part], self.start[level, part]
            hit = size > 0
            for i in range(HASHES):
                at = probe(key, level, i) % np.maximum(size, np.uint64(1))
                byte = self.bits[np.minimum(start + (at >> np.uint64(3)).astype(np.int64), len(self.bits) - 1)]
                hit &= (byte >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            alive = alive[hit]
            out[alive] = TYPICAL[level]
            if not len(alive):
                break
        return out

    def unsure(self, counts: np.ndarray) -> np.ndarray:
        """Which n-grams, by their ``counts`` here, may be among those left out of the filter."""
        return (counts == 0) & (self.lowest > 0)


class NgramModel(NamedTuple):
    """``ngrams`` has the exact count ``n``, by ``key``, of each training word and each pair left out of the filter."""

    ngrams: DataFrame
    tokens: int
    distinct: int
    whole: bool             # whether the filter has every n-gram
    shared: Broadcast       # the count filter, and sorted keys and counts of frequent words


def probe(keys: np.ndarray, level: int, i: int) -> np.ndarray:
    return mix(keys + np.uint64((level * HASHES + i + 1) * _STEP % 2 ** 64))


def token_keys(cutter: WordCutter, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys of all tokens, of what stands before each, of both as a pair, and each text's first token."""
    words = cutter.cut(raw, at)
    tokens = np.insert(words.prints & ~np.uint64(1), words.at[1:], END)
    first = words.at + np.arange(len(words.at))
    before = np.roll(tokens, 1)
    before[first[:-1]] = START
    return tokens, before, mix(before * _PAIR + tokens) | np.uint64(1), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter = WordCutter(lower=True)
    waiting, size = [], 0

    def counted() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(waiting) if waiting else np.zeros(0, np.uint64), return_counts=True)
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    for _, raw, at in small_batches(batches):
        tokens, _, pairs, first = token_keys(cutter, raw, at)
        waiting += [tokens, pairs, np.full(len(first) - 1, START)]
        size += 2 * len(tokens)
        if size >= GATHERED:
            yield counted()
            waiting, size = [], 0
    yield counted()


def level_of(n: Column) -> Column:
    """Level of a count on the logarithmic scale."""
    return F.floor(F.ln(n) / math.log(BASE) + 1e-9).cast("int")


def _slices(batches: Iterator[pa.RecordBatch], lowest: int) -> Iterator[pa.RecordBatch]:
    """Build the filter's slices whose n-grams a partition holds."""
    rows = [(b.column("key").to_numpy().view(np.uint64), b.column("level").to_numpy()) for b in batches]
    if not rows:
        return
    key, level = (np.concatenate(x) for x in zip(*rows))
    order = np.argsort(key)
    key, level = key[order], level[order]
    part = key >> np.uint64(54)
    for s in np.unique(part):
        own = slice(*np.searchsorted(part, [s, s + np.uint64(1)]))
        for j in range(lowest, int(level[own].max()) + 1):
            entered = key[own][level[own] >= j]
            flags = np.zeros(len(entered) * BITS // 8 * 8 + 8, bool)
            for i in range(HASHES):
                flags[probe(entered, j, i) % np.uint64(len(flags))] = True
            yield pa.record_batch([pa.array([int(s)], pa.int32()), pa.array([j], pa.int32()),
                                   pa.array([np.packbits(flags, bitorder="little").tobytes()])], ["part", "level", "bits"])


def fit(texts: DataFrame, text: str = "text", filter_bytes: int = FILTER_BYTES) -> NgramModel:
    """Count all words and pairs of ``texts`` and build the filter."""
    counts = texts.select(F.col(text).alias("text")).mapInArrow(_count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("level", level_of(F.col("n"))), "ngram_counts")
    word = F.col("key") % 2 == 0
    steps = np.zeros((LEVELS + 1, 3), np.int64)     # n-grams, words and tokens by level
    for level, *own in counts.groupBy("level").agg(F.count(F.lit(1)), F.count_if(word), F.sum(F.when(word, F.col("n")).otherwise(0))).collect():
        steps[level] = own
    from_level = steps[::-1].cumsum(axis=0)[::-1]   # the same for each level and all above
    # An n-gram has an entry at every level up to its own; each slice and level rounds up by a byte.
    size = (from_level[:, 0] * BITS // 8 + SLICES * (from_level[:, 0] > 0))[::-1].cumsum()[::-1]
    lowest = int(np.argmax(size <= filter_bytes))
    head = counts.where(F.col("level") >= lowest).select("key", "level").repartition(F.shiftrightunsigned("key", 54))
    parts = stored(head.mapInArrow(lambda batches: _slices(batches, lowest), "part int, level int, bits binary"), "ngram_filter")
    total = parts.agg(F.sum(F.length("bits"))).first()[0] or 0
    often = int(np.argmax(from_level[:, 1] <= FREQUENT_WORDS))
    frequent = counts.where(word & (F.col("level") >= often)).select("key", "n").toArrow()
    keys, n = frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(keys)
    # One part of the filter at a time passes through the driver.
    filter_ = CountFilter(lowest, total, parts.coalesce(16).toLocalIterator())
    shared = texts.sparkSession.sparkContext.broadcast((filter_, keys[order], n[order]))
    ngrams = counts.where(word | (F.col("level") < lowest)).select("key", "n")
    return NgramModel(ngrams, int(steps[:, 2].sum()), int(steps[:, 1].sum()), lowest == 0, shared)


def score(docs: DataFrame, model: NgramModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    add-one word frequencies, and ``n_known`` counts tokens met in training.
    """
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["doc"]
    shared, total, distinct, whole = model.shared, model.tokens, model.distinct, model.whole
    names = ["row", "doc", "key", "n_tokens", "n_known", "base", "score", "pair", "role", "times", "of_pair", "of_word", "of_context"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, often, n_often = shared.value
        cutter = WordCutter(lower=True)
        row = TaskContext.get().partitionId() << 40
        for batch, raw, at in small_batches(batches):
            tokens, before, pairs, first = token_keys(cutter, raw, at)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            word, which = np.unique(tokens, return_inverse=True)
            context, after = np.unique(before, return_inverse=True)
            pair, both = np.unique(pairs, return_inverse=True)
            of_pair, of_word, of_context = (counts.counts(x) for x in (pair, word, context))
            alone = (of_word + 0.5) / (total + 0.5 * (distinct + 1))
            chance = (of_pair[both] + PRIOR * alone[which]) / (of_context[after] + PRIOR)
            # A pair's quantised count can exceed its context's.
            log = np.log10(np.minimum(chance, 1.0))
            place = np.minimum(np.searchsorted(often, word), max(0, len(often) - 1))
            found = often[place] == word if len(often) else np.zeros(len(word), bool)
            exact = np.where(found, n_often[place], 0) if len(often) else np.zeros(len(word))
            known = found[which]
            n = len(first) - 1
            ids = row + np.arange(n)
            row += n
            if not whole:
                # Tokens with a count to look up are scored after the join, once for each pair of a text.
                seek = [counts.unsure(c)[i] for c, i in ((of_pair, both), (of_word, which), (of_context, after))]
                late = np.flatnonzero(seek[0] | seek[1] | seek[2])
                log[late] = 0
                _, one, times = np.unique(owner[late] * len(pair) + both[late], return_index=True, return_counts=True)
                one = late[one]
                for role, (keys, wanted) in enumerate(zip((pairs, tokens, before), seek)):
                    # The pair's line has the counts that the filter knows.
                    pick = wanted[one] | (role == 0)
                    at_, none = one[pick], int(pick.sum())
                    own = [times[pick], of_pair[both[at_]], of_word[which[at_]], of_context[after[at_]]]
                    yield pa.record_batch([
                        pa.array(ids[owner[at_]]), pa.nulls(none, batch.column("doc").type), pa.array(keys[at_].view(np.int64)),
                        *(pa.array(np.zeros(none, t)) for t in (np.int64, np.int64, float, float)),
                        pa.array(pairs[at_].view(np.int64)), pa.array(np.full(none, role, np.int32)),
                        *(pa.array(x if role == 0 else np.zeros_like(x)) for x in own)], names)
            sums = [np.bincount(owner, weights=w, minlength=n) for w in (known, np.log10(exact + 1)[which], log)]
            # One row per text, under an odd key that no word has, and one per rare word in it.
            rare = np.flatnonzero(~known)
            none = len(rare)
            columns = [
                pa.array(np.concatenate([ids, ids[owner[rare]]])),
                pa.concat_arrays([batch.column("doc"), pa.nulls(none, batch.column("doc").type)]),
                pa.array(np.concatenate([(mix(ids.astype(np.uint64)) | np.uint64(1)), tokens[rare]]).view(np.int64)),
                pa.array(np.concatenate([np.diff(first), np.zeros(none, np.int64)])),
                pa.array(np.concatenate([sums[0].astype(np.int64), np.zeros(none, np.int64)])),
                *(pa.array(np.concatenate([s, np.zeros(none)])) for s in sums[1:])]
            if not whole:
                columns += [pa.nulls(n + none, t) for t in (pa.int64(), pa.int32(), pa.int64(), *[pa.float64()] * 3)]
            yield pa.record_batch(columns, names[:len(columns)])

    schema = f"row long, doc {kind}, key long, n_tokens long, n_known long, base double, score double"
    if not whole:
        schema += ", pair long, role int, times long, of_pair double, of_word double, of_context double"
    parts = rows.mapInArrow(scored, schema).join(model.ngrams, "key", "left")
    n = F.col("n") if whole else F.when(F.col("pair").isNull() & (F.col("n_tokens") == 0), F.col("n"))
    sums = [F.max("doc").alias("doc"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base").alias("base")]
    parts = (parts.withColumn("n_known", F.col("n_known") + F.when(n.isNotNull(), 1).otherwise(0))
             .withColumn("base", F.col("base") + F.coalesce(F.log10(n + 1), F.lit(0.0))))
    if not whole:
        late = F.max("times") * F.log10(F.least(_looked_up_chance(total, distinct), F.lit(1.0)))
        parts = (parts.repartition("row").groupBy("row", "pair")
                 .agg(*sums, F.when(F.col("pair").isNull(), F.sum("score")).otherwise(late).alias("score")))
    return (parts.groupBy("row").agg(*sums, F.sum("score").alias("score"))
            .select(F.col("doc").alias(key), "n_tokens", "n_known",
                    (F.col("base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), "score"))


def _looked_up_chance(total: int, distinct: int) -> Column:
    """Probability of a pair from its lines: counts that the filter knows, and ``n`` for those looked up."""
    found = F.when(F.col("n").isNotNull(), F.element_at(F.array(*map(F.lit, TYPICAL)), level_of(F.col("n")) + 1)).otherwise(0.0)
    of_pair, of_word, of_context = (
        F.sum(F.when((F.col("role") == i) & (F.col(c) == 0), found).otherwise(F.col(c)))
        for i, c in enumerate(("of_pair", "of_word", "of_context")))
    return (of_pair + PRIOR * (of_word + 0.5) / (total + 0.5 * (distinct + 1))) / (of_context + PRIOR)
