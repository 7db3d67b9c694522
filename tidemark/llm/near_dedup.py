"""Near-duplicate documents by MinHash sketches, banding and exact verification.

A document's set holds its distinct shingles of five words, A-Z lower-cased; with
fewer words the whole sequence is its one shingle. Documents are linked when their
sets' similarity (shared over all shingles) is at least ``MIN_SIMILARITY`` percent.

*Sketching.* Every round throws each shingle into one of the sketch's bins by a new
hash, and a bin keeps its least value; values of later rounds are larger. Rounds end
when every bin is full. Round ``BINS + i`` throws all shingles into bin ``i``, so
even one shingle fills the sketch, and a few rounds do for a long text. Unlike
one-permutation hashing this leaves no empty bin to patch, and the share of equal
bins stays close to the similarity.

*Banding.* Documents that agree on one band of four bins meet in a bucket. A pair at
75 % misses all 32 bands once in 170,000 times.

*Verification.* In each bucket one hub is compared with all members by full sets; in a
bucket of up to three documents everyone is compared. Linked documents merge, and a
bucket whose documents are in one component is done. So a group of copies costs about
one comparison per document. Documents with equal sets are one node throughout.

*Differences.* Members that are left, such as texts edited apart from each other, are
known by their differences from the shingles usual among them: what they lack and what
they have beyond. Two members are linked if they share enough differences, so only those
that meet in one of their rarest differences are looked at, and only linked ones become
a pair. This finds every link that is left.

*Bounds.* Two documents share at most the shingles that each has in common with any
other candidate. Members that can be linked with none of the others leave the bucket.

A null or empty text, or one without words, is linked with nothing. So is a row without
a key. Rows that share a key are judged each by their own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import keep_rows, stored
from tidemark.llm.words import WordCutter, Words, combine, mix, small_batches

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75
BINS = 128
BAND = 4
#: Pairs with fewer equal bins than this share are not compared in full; 75 % lies five deviations above it.
LEAST_SHARE = 0.55
_STEP = 0x9E3779B97F4A7C15
_NAME_BITS = 57       # of a shingle's fingerprint in the name of a difference


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of each text, one text after another, and their limits."""
    counts = np.diff(words.at)
    owner = np.repeat(np.arange(len(counts)), counts)
    prints = combine(words.prints, SHINGLE_WORDS)
    inside = owner[:len(prints)] == owner[len(owner) - len(prints):]
    prints, owner = prints[inside], owner[:len(prints)][inside]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        single = [combine(words.prints[words.at[i]:words.at[i + 1]], int(counts[i]))[0] for i in short]
        prints, owner = np.append(prints, np.array(single, np.uint64)), np.append(owner, short)
    order = np.lexsort((prints, owner))
    prints, owner = prints[order], owner[order]
    new = np.ones(len(prints), bool)
    new[1:] = (prints[1:] != prints[:-1]) | (owner[1:] != owner[:-1])
    return prints[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def fill_bins(prints: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sketch of every text with a shingle, ``BINS`` values each; others stay at the largest value."""
    empty = np.uint64(2 ** 64 - 1)
    sketch = np.full((len(at) - 1) * BINS, empty)
    owner = np.repeat(np.arange(len(at) - 1) * BINS, np.diff(at))
    for i in range(2 * BINS):
        thrown = mix(prints + np.uint64((i + 1) * _STEP % 2 ** 64))
        bins = (thrown >> np.uint64(57)).astype(np.int64) if i < BINS else i - BINS
        np.minimum.at(sketch, owner + bins, (thrown & np.uint64(2 ** 56 - 1)) | np.uint64(i << 56))
        open_ = (sketch.reshape(-1, BINS) == empty).any(axis=1)[owner // BINS]
        prints, owner = prints[open_], owner[open_]
        if not len(prints):
            break
    return sketch.reshape(-1, BINS)


def _sums(prints: np.ndarray, at: np.ndarray) -> np.ndarray:
    """128-bit fingerprint of each set, from sums that do not depend on order."""
    out = np.zeros((len(at) - 1, 2), np.uint64)
    full = np.flatnonzero(np.diff(at))
    for i in range(2):
        if len(full):
            out[full, i] = np.add.reduceat(mix(prints ^ np.uint64((i + 7) * _STEP % 2 ** 64)), at[full])
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter = WordCutter(lower=True)
    for batch, raw, at in small_batches(batches):
        prints, limits = shingle_sets(cutter.cut(raw, at))
        sketch = fill_bins(prints, limits)
        n = len(sketch)
        bands = np.zeros((n, BINS // BAND), np.uint64) + np.arange(1, BINS // BAND + 1, dtype=np.uint64)
        for i in range(BAND):
            bands = mix(bands * np.uint64(_STEP) + sketch[:, i::BAND])
        offsets = pa.array(np.arange(n + 1) * (BINS // BAND), pa.int32())
        yield pa.record_batch([
            batch.column("key"), batch.column("digest"), pa.array(np.diff(limits)),
            pa.array([x.tobytes() for x in _sums(prints, limits)], pa.binary()),
            pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
            pa.array([x.tobytes() for x in (sketch & np.uint64(0xFFFF)).astype(np.uint16)], pa.binary())],
            ["key", "digest", "n_shingles", "set_key", "bands", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter = WordCutter(lower=True)
    for batch, raw, at in small_batches(batches):
        prints, limits = shingle_sets(cutter.cut(raw, at))
        sets = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(prints.view(np.int64)))
        yield pa.record_batch([batch.column("key"), pa.array([x.tobytes() for x in _sums(prints, limits)], pa.binary()), sets],
                              ["key", "set_key", "shingles"])


def _common(sets: DataFrame) -> DataFrame:
    """Per node: ``size`` of its set, and ``common``, how many of it other nodes have too."""
    alone = (sets.select("node", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
             .where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("alone")))
    return sets.select("node", F.size("shingles").cast("long").alias("size")).join(alone, "node", "left").select(
        "node", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common"))


def _alike_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BINS) for c in ("sketch_a", "sketch_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= LEAST_SHARE))


def _compared(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, kind: str) -> DataFrame:
    """``pairs`` of nodes with ``both``, the size of what they share, and whether they are ``linked``.

    Pairs with quite different sketches are left out, unless marked ``full``.
    """
    schema = f"a {kind}, b {kind}"
    of = lambda table, column, side: table.select(F.col("node").alias(side), F.col(column[0]).alias(column[1] + side))
    pairs = stored(pairs.groupBy("a", "b").agg(F.max("full").alias("full")), "near_dedup_pairs")
    near = (pairs.where("not full").join(of(sketches, ("sketch", "sketch_"), "a"), "a").join(of(sketches, ("sketch", "sketch_"), "b"), "b")
            .mapInArrow(_alike_sketches, schema)).union(pairs.where("full").select("a", "b"))
    both = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    sizes = F.size("set_a") + F.size("set_b")
    return stored(near.join(of(sets, ("shingles", "set_"), "a"), "a").join(of(sets, ("shingles", "set_"), "b"), "b")
                  .select("a", "b", both.alias("both"), sizes.alias("sizes"))
                  .select("a", "b", "both", (100 * F.col("both") >= MIN_SIMILARITY * (F.col("sizes") - F.col("both"))).alias("linked")),
                  "near_dedup_compared")


def _bounded(places: DataFrame, compared: DataFrame, labels: DataFrame) -> DataFrame:
    """Add to each member of a bucket ``need`` and ``room``, from its differences to the bucket's ``first`` hub.

    Let H be the hub's set. A member lacks ``d`` of it, has ``u`` beyond it, and shares at most
    ``c`` of these differences with anyone. Two members are similar enough if they share
    ``s`` differences with 14 s >= need + need', where need = 8 d + 6 u - |H|. As s is at
    most either member's c, each one's need must be within the other's room, 14 c - need.
    Members whom nobody in the bucket can meet are left out.
    """
    lacks, beyond = F.col("first.size") - F.col("both"), F.col("size") - F.col("both")
    need = 8 * lacks + 6 * beyond - F.col("first.size")
    told = stored(places.join(compared.select("a", "b", "both"), (F.least("node", "first.node") == F.col("a")) & (F.greatest("node", "first.node") == F.col("b")))
                  .join(labels, "node").select("node", "label", "bucket", "size", "common", need.alias("need"),
                                               (14 * (lacks + F.col("common") - F.col("both")) - need).alias("room")), "near_dedup_told")
    reach = F.min("need").alias("least_need"), F.max("room").alias("most_room")
    able = "need <= most_room and room >= least_need"
    # Joined documents stand together here, so only buckets where different components can meet go on.
    parts = told.groupBy("bucket", "label").agg(F.min("need").alias("need"), F.max("room").alias("room"))
    able_parts = parts.join(parts.groupBy("bucket").agg(*reach), "bucket").where(able)
    limits = able_parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.min("need").alias("least_need"), F.max("room").alias("most_room")).where("parts > 1")
    return told.join(limits, "bucket").where(able).drop("parts", "least_need", "most_room")


def _merged(labels: DataFrame, compared: DataFrame) -> DataFrame:
    """``labels`` of all nodes after the components of linked pairs became one."""
    of = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}"))
    merged = connected_components(compared.where("linked").join(of("a"), "a").join(of("b"), "b")
                                  .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    return stored(labels.join(merged.withColumnRenamed("node", "label"), "label", "left")
                  .select("node", F.coalesce("component", "label").alias("label")), "near_dedup_labels")


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to each member of a family its ``differences`` from the family's usual shingles, rarest first, and ``need``.

    A shingle is usual if more than half of the family have it. A difference is named by the
    shingle, with the magnitude of the number of members that have this difference in front;
    those of one member alone are counted in ``need`` but not listed.
    """
    held = members.join(sets, "node").select("family", "node", F.explode("shingles").alias("shingle"))
    usual = F.col("f") * 2 > F.col("n")
    having = F.greatest(F.when(usual, F.col("n") - F.col("f")).otherwise(F.col("f")), F.lit(1))
    name = F.shiftleft(F.floor(F.log2(having)).cast("long"), _NAME_BITS).bitwiseOR(F.col("shingle").bitwiseAND(F.lit((1 << _NAME_BITS) - 1)))
    names = stored(held.groupBy("family", "shingle").agg(F.count(F.lit(1)).alias("f"))
                   .join(members.groupBy("family").agg(F.count(F.lit(1)).alias("n")), "family")
                   .select("family", "shingle", usual.alias("usual"), name.alias("name")), "near_dedup_names")
    own = held.join(names, ["family", "shingle"]).groupBy("family", "node").agg(
        F.collect_list(F.when(F.col("usual"), F.col("name"))).alias("has"), F.collect_list(F.when(~F.col("usual"), F.col("name"))).alias("beyond"))
    whole = names.groupBy("family").agg(F.collect_list(F.when(F.col("usual"), F.col("name"))).alias("whole"))
    lacks = own.join(whole, "family").withColumn("lacks", F.array_except("whole", "has"))
    listed = F.filter(F.concat("lacks", "beyond"), lambda x: x >= 1 << _NAME_BITS)
    return members.join(lacks.select("family", "node", F.array_sort(listed).alias("differences"),
                                     (8 * F.size("lacks") + 6 * F.size("beyond") - F.size("whole")).cast("long").alias("need")), ["family", "node"])


def _alike_differences(places: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that link all members of a bucket that are similar enough and not in one component yet.

    Buckets with the same first member are one family. Two of its members are similar
    enough if they share ``s`` differences with 14 s >= need + need' (see ``_bounded``). Those that
    need none are all linked with the member of least need, the core. Others share one of
    their rarest differences, as the rest of either's would be too few.
    """
    buckets = places.groupBy("bucket").agg(F.min("node").alias("family"), F.min("label").alias("low"), F.max("label").alias("high"))
    members = stored(places.join(buckets.where("low <> high"), "bucket").select("family", "node", "label").distinct(), "near_dedup_families")
    told = stored(_differences(members, sets), "near_dedup_differences")
    near = F.col("need") + F.col("core.need") <= 0
    told = told.join(told.groupBy("family").agg(F.min(F.struct("need", "node", "label")).alias("core")), "family").withColumn("near", near)
    cored = told.where("near and label <> core.label").select(F.col("core.node").alias("a"), F.col("node").alias("b"))
    # Members near the core are linked with each other already.
    least = told.groupBy("family").agg(F.min(F.when(~F.col("near"), F.col("need"))).alias("far_need"))
    fewest = F.greatest(F.ceil((F.col("need") + F.when(F.col("near"), F.col("far_need")).otherwise(F.col("core.need"))) / 14), F.lit(1))
    size = F.size("differences")
    told = (told.join(least.where("far_need is not null"), "family").withColumn("first", (size - fewest + 1).cast("int")).where("first > 0")
            .select("family", "node", "label", F.when(F.col("near"), F.col("core.label")).otherwise(F.col("label")).alias("part"), "need", "differences",
                    F.posexplode(F.slice("differences", F.lit(1), F.col("first"))).alias("place", "difference"))
            .withColumn("rest", F.size("differences") - F.col("place")))
    told = stored(told, "near_dedup_rare_differences")
    other = told.select(*(F.col(c).alias(f"other_{c}") for c in ("family", "difference", "node", "label", "part", "need", "differences", "rest")))
    # The join itself tells whether two members are alike, so others never become a row.
    met = told.join(other, F.expr("""family = other_family and difference = other_difference
        and node < other_node and label <> other_label and part <> other_part
        and 14 * least(rest, other_rest) >= need + other_need
        and 14 * size(array_intersect(differences, other_differences)) >= need + other_need""")).select(F.col("node").alias("a"), F.col("other_node").alias("b"))
    return cored.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).union(met).withColumn("full", F.lit(True))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that links lead to, the row's own included;
    the row with that key is kept.
    """
    return _judged(docs, key, text).select(F.col("key").alias(key), "n_shingles", "component_id", "kept")


def _judged(docs: DataFrame, key: str, text: str) -> DataFrame:
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), _digest(text).alias("digest"))
    kind = dict(rows.dtypes)["key"]
    sketched = stored(rows.mapInArrow(
        _sketches, f"key {kind}, digest long, n_shingles long, set_key binary, bands array<long>, sketch binary")
        .withColumn("row", F.monotonically_increasing_id()), "near_dedup_sketches")
    # One node stands for all documents with one set: the first of them.
    nodes = stored(sketched.where("key is not null and n_shingles > 0").groupBy("set_key")
                   .agg(F.min(F.struct("key", "row")).alias("node")).withColumn("row", F.col("node.row")), "near_dedup_nodes")
    kind_of_node = f"struct<key:{kind},row:bigint>"
    classes = sketched.join(nodes.select("row", "node"), "row")
    places = classes.select("node", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").count().where("count > 1").select("bucket")
    places = stored(places.join(shared, "bucket"), "near_dedup_buckets")
    wanted = stored(places.select("node").distinct().join(nodes, "node").select("node", F.col("node.key").alias("key"), "set_key"), "near_dedup_wanted")
    sketches = stored(classes.join(wanted.select("node"), "node", "left_semi").select("node", "sketch"), "near_dedup_wanted_sketches")
    sets = stored(rows.select("key", "text").join(wanted.select("key").distinct(), "key", "left_semi")
                  .mapInArrow(_full_sets, f"key {kind}, set_key binary, shingles array<long>")
                  .join(wanted, ["key", "set_key"]).select("node", "shingles").distinct(), "near_dedup_sets")
    places = places.join(_common(sets), "node").where(f"100 * common >= {MIN_SIMILARITY} * size")
    places = stored(places, "near_dedup_places")
    buckets = (places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("node", "size")).alias("first"))
               .where("n > 1"))
    live = stored(places.join(buckets, "bucket").withColumn("hub", (F.col("n") <= 3) | (F.col("node") == F.col("first.node"))), "near_dedup_live")
    hub = live.where("hub").select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "common")))
    # All members of a larger bucket are compared with its hub.
    full = F.col("n") > 3
    enough = F.expr(f"{100 + MIN_SIMILARITY} * least(common, other_common) >= {MIN_SIMILARITY} * (size + other_size)")
    pairs = (live.join(hub, "bucket").where("node <> other_node").where(full | enough)
             .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"), full.alias("full")))
    compared = _compared(pairs, sketches, sets, kind_of_node)
    labels = _merged(wanted.select("node", F.col("node").alias("label")), compared)
    left = _bounded(live.where("not hub"), compared, labels)
    labels = _merged(labels, _compared(_alike_differences(left, sets), sketches, sets, kind_of_node))
    component = F.coalesce("label", "node")
    return (sketched.select("row", "key", "digest", "n_shingles", "set_key").join(nodes.select("set_key", "node"), "set_key", "left")
            .join(labels, "node", "left").withColumn("component", F.when(F.col("key").isNotNull(), component))
            .select("key", "digest", "n_shingles", F.coalesce("component.key", "key").alias("component_id"),
                    F.coalesce(F.col("component.row") == F.col("row"), F.lit(True)).alias("kept")))


def _digest(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component, with the columns of ``docs``; of rows without a key, one per text."""
    return keep_rows(docs, key, _digest(text), _judged(docs, key, text))
