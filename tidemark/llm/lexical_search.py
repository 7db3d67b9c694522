"""Ranked full-text search: the best documents for each query text, without random access.

A document's score for a query sums ``weight * impact`` over the query's different
terms. Rare terms weigh more; the impact grows with a term's occurrences in the
document and falls with the document's length. Everything but the logarithm in the
weight is integer arithmetic, so scores don't depend on how documents are dealt.

*Index.* One pass cuts the documents into terms and keeps, per document, its length
and the counts of those terms that some query has. Collection statistics are
aggregated from that table.

*Search.* Each task reads its share of the index and sorts every term's entries by
falling impact. A query's lists are then read in step, deeper each time. What was read
is a document's lower bound; what its unread lists could still add at most gives the
upper bound. Reading goes on until every document that can still be among the best has
equal bounds, which settles membership, ties and scores at once. Scores found so far
in a task are a bar for its later documents. Only a task's best leave it.

Queries are handled in blocks of about ``BLOCK_TERMS`` terms, so what is sent to the
tasks is bounded. A null text has no terms: such a query has no result, such a document
is never found and doesn't count in the statistics. Rows repeated in either table are
ranked each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.words import WordCutter, ranges, small_batches

#: A term is a run of ASCII letters and digits and of all characters outside ASCII.
SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]
BLOCK_TERMS = 1_000_000     # terms of the queries searched for at a time
ENTRIES = 2_000_000         # index entries that a task holds at a time
FIRST_DEPTH = 256           # entries of each list read in the first step


class Collection(NamedTuple):
    """What scoring needs of a block of queries and of all documents.

    Query ``ids[i]`` has the terms ``terms[at[i]:at[i + 1]]``; ``weights`` has one value per term.
    """

    ids: np.ndarray
    terms: np.ndarray
    at: np.ndarray
    weights: np.ndarray
    documents: int
    length: int


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter = WordCutter(lower=True, separators=SEPARATORS)
    for batch, raw, at in small_batches(batches):
        words = cutter.cut(raw, at)
        terms = [np.unique(words.prints[a:b]).view(np.int64) for a, b in zip(words.at[:-1], words.at[1:])]
        yield pa.record_batch([batch.column("query"), pa.array(terms, pa.list_(pa.int64()))], ["query", "terms"])


def index(docs: DataFrame, key: str, text: str, terms: np.ndarray) -> DataFrame:
    """Per document with a term: ``key``, ``length``, and ``term`` (place in ``terms``) with its count in ``times``."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, wanted = WordCutter(lower=True, separators=SEPARATORS), shared.value
        for batch, raw, at in small_batches(batches):
            words = cutter.cut(raw, at)
            length = np.diff(words.at)
            place = np.minimum(np.searchsorted(wanted, words.prints), len(wanted) - 1)
            found = np.flatnonzero(wanted[place] == words.prints)
            owner = np.searchsorted(words.at, found, "right") - 1
            entry, times = np.unique(owner * len(wanted) + place[found], return_counts=True)
            limits = pa.array(np.searchsorted(entry, np.arange(len(length) + 1) * len(wanted)).astype(np.int32))
            lists = (pa.ListArray.from_arrays(limits, pa.array(x.astype(np.int32))) for x in (entry % len(wanted), times))
            yield pa.record_batch([batch.column("key"), pa.array(length), *lists], ["key", "length", "term", "times"]).filter(pa.array(length > 0))

    return rows.mapInArrow(indexed, f"key {dict(rows.dtypes)['key']}, length long, term array<int>, times array<int>")


def best_documents(starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, values: np.ndarray,
                   count: int, top: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``top`` best, and their scores.

    The lists are the ranges of ``docs`` and ``values`` that ``starts`` and ``sizes``
    give, each by falling value. Documents that score below ``bar`` may be left out.
    """
    depth, longest = FIRST_DEPTH, int(sizes.max(initial=0))
    while True:
        read = np.minimum(sizes, depth)
        at = ranges(starts, read)
        # Sums stay below 2**53, so doubles hold them exactly.
        lower = np.bincount(docs[at], values[at], count)
        unread = np.where(read < sizes, values[np.minimum(starts + read, len(values) - 1)], 0) if len(values) else read
        upper = lower + unread.sum() - np.bincount(docs[at], np.repeat(unread, read), count)
        if count > top:
            bar = max(bar, np.partition(lower, count - top)[count - top])
        open_ = np.flatnonzero((upper >= bar) & (upper > 0))
        if depth >= longest or (lower[open_] == upper[open_]).all():
            return open_, lower[open_].astype(np.int64)
        depth *= 4


def search(entries: DataFrame, collection: Collection, top: int, held: int = ENTRIES) -> DataFrame:
    """The best documents of each share of the index: ``id`` of the query, ``key`` and ``score``."""
    shared = entries.sparkSession.sparkContext.broadcast(collection)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = shared.value
        bars = np.zeros((len(c.at) - 1, top), np.int64)    # the best scores of each query so far
        waiting, size = [], 0

        def found() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            order = pc.sort_indices(rows, [("key", "ascending")], null_placement="at_start")
            rows = rows.take(order).combine_chunks()
            n, term, times = (rows[x].chunk(0) for x in ("length", "term", "times"))
            owner = np.repeat(np.arange(len(n)), pc.list_value_length(term).to_numpy())
            dampen = 10 + 90 * n.to_numpy() * c.documents // c.length
            term, times = term.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            values = c.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * dampen[owner]))
            order = np.lexsort((-values, term))
            owner, values = owner[order], values[order]
            start = np.searchsorted(term[order], np.arange(len(c.weights) + 1))
            query, place, score = ([np.zeros(0, np.int64)] for _ in range(3))
            for i in range(len(c.at) - 1):
                own = c.terms[c.at[i]:c.at[i + 1]]
                docs, scores = best_documents(start[own], start[own + 1] - start[own], owner, values, len(n), top, bars[i, 0])
                best = np.lexsort((docs, -scores))[:top]
                best = best[scores[best] > 0]
                query.append(np.full(len(best), c.ids[i]))
                place.append(docs[best])
                score.append(scores[best])
                bars[i] = np.sort(np.concatenate([bars[i], scores[best]]))[-top:]
            return pa.record_batch([pa.array(np.concatenate(query)), rows["key"].chunk(0).take(pa.array(np.concatenate(place))),
                                    pa.array(np.concatenate(score))], ["id", "key", "score"])

        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("term").flatten()) + batch.num_rows
            if size >= held:
                yield found()
                waiting, size = [], 0
        if size:
            yield found()

    return entries.mapInArrow(searched, f"id long, key {dict(entries.dtypes)['key']}, score long")


def rank(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query: str = "item_id",
         query_text: str = "text", top: int = 10, block_terms: int = BLOCK_TERMS,
         held: int = ENTRIES) -> DataFrame:
    """The ``top`` documents of each query with a score above 0: ``query``, ``rank``, ``key`` and ``score``.

    Ranks are unique and start at 1; of equal scores the smaller key comes first.
    ``block_terms`` and ``held`` bound what tasks hold; results don't depend on them.
    """
    asked = queries.select(F.col(query).alias("query"), F.col(query_text).alias("text"))
    asked = stored(asked.mapInArrow(_query_terms, f"query {dict(asked.dtypes)['query']}, terms array<long>")
                   .withColumn("id", F.monotonically_increasing_id()), "search_queries")
    blocks = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms
    hits = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "terms").toArrow()
        lists = pa.concat_arrays([pa.array([], pa.list_(pa.int64())), *(x.cast(pa.list_(pa.int64())) for x in rows["terms"].chunks)])
        terms, own = np.unique(np.append(lists.flatten().to_numpy(), 0).view(np.uint64), return_inverse=True)
        entries = stored(index(docs, key, text, terms), "search_index")
        documents, length = entries.agg(F.count(F.lit(1)), F.sum("length")).first()
        counted = entries.select(F.explode("term").alias("term")).groupBy("term").count().toArrow()
        holding = np.zeros(len(terms), np.int64)
        holding[counted["term"].to_numpy()] = counted["count"].to_numpy()
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
        at = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
        hits.append(search(entries, Collection(rows["id"].to_numpy(), own, at, np.array(weights, np.int64), documents, length or 1), top, held))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), F.col("key").asc_nulls_first()))
    return (reduce(DataFrame.unionAll, hits).withColumn("rank", place).where(F.col("rank") <= top)
            .join(asked.select("id", "query"), "id").select(F.col("query").alias(query), "rank", F.col("key").alias(key), "score"))
