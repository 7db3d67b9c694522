"""Mix sources to target weights by exact block quotas.

Sources share a budget of words by weight. No source may exceed ``max_repeats``
times its size; what it cannot take is shared anew among the others. Every
source's rows are dealt by hash into at most ``BLOCKS`` blocks. Blocks are drawn
in a random order, whole rounds first and then single ones as long as they fit
the target, which gives each source an exact quota of draws.

A tree then splits the quotas among output shards: at each node, the number of
draws that go left is drawn from the multivariate hypergeometric distribution, so
every shard gets a random mix with no draw lost or doubled. Each shard takes its
own stretch of every source's permuted draws and orders rows by a hash.

All randomness comes from hashes of the seed, so reruns agree. A null source is a
source of its own, a null text has size 0, repeated rows count each, and an empty
table gives no rows. A source whose rows have no words has target 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import WORD, stored

BLOCKS = 2048
WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
SHARD_WORDS = 8_000_000     # words of an output shard, at most about
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A text that is never null and sorts as the source does; empty for a null source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` (its key) and ``source_size``, one row per source.

    Sources take the ``weights`` in code-point order, repeating, a null source
    last. With sources by ascending size per weight, those up to some point are
    full, and the rest share what is left by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source") == "", "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumn("weight", weight)
            .withColumn("level", (budget * F.sum("source_size").over(everything)
                                  - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                        / F.sum("weight").over(after))
            # It rises while sources are full and falls from the first that is not, which fixes it for all.
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("level") * F.col("weight"), F.lit(float(max_repeats)) * F.col("source_size")))
            .select("source", "source_size", "target"))


def log_factorial(n: Column) -> Column:
    """ln(n!), by Stirling's series from n + 9 down."""
    x = n.cast("double") + 10
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    product = x - 1
    for i in range(2, 10):
        product = product * (x - i)
    return series - F.log(product)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """Number of ``marked`` among ``drawn`` of ``total`` items, for a uniform ``u`` in (0, 1).

    Adds up probabilities over the whole range that holds more than 1e-30 of them.
    """
    choose = lambda n, k: log_factorial(n) - log_factorial(k) - log_factorial(n - k)
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = 12 * F.sqrt(mean + 1) + 12
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - spread)).cast("long")
    high = F.greatest(low, F.least(drawn, marked, F.ceil(mean + spread).cast("long")))
    start = F.struct(F.lit(0.0).alias("sum"), low.alias("k"))

    def add(state: Column, k: Column) -> Column:
        p = F.exp(choose(marked, k) + choose(total - marked, drawn - k) - choose(total, drawn))
        return F.struct((state["sum"] + p).alias("sum"), F.when(state["sum"] < u, k).otherwise(state["k"]).alias("k"))

    return F.aggregate(F.sequence(low, high), start, add, lambda s: s["k"])


def split_quotas(quotas: DataFrame, levels: int, seed: int = SEED) -> DataFrame:
    """Split each ``source``'s ``quota`` among ``2 ** levels`` shards.

    Returns ``source`` and ``counts``, the number of its draws in each shard. At
    each node, sources are handled in turn: a source's share of the left half is
    hypergeometric given what the sources before it have taken.
    """
    half = lambda turn, side, n: F.struct(turn["source"].alias("source"), F.lit(side).alias("half"), n.alias("n"))
    tree = quotas.select("source", F.lit(0).alias("node"), F.col("quota").alias("n"))
    for level in range(levels):
        turns = tree.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("turns"),
                                         F.sum("n").alias("total"))
        start = F.struct(F.col("total").alias("total"), F.floor((F.col("total") + 1) / 2).alias("room"),
                         F.expr("cast(array() as array<struct<source:string,half:int,n:bigint>>)").alias("out"))

        def take(state: Column, turn: Column) -> Column:
            u = (F.pmod(F.xxhash64(turn["source"], F.col("node"), F.lit(level), F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
            left = hypergeometric(state["total"], turn["n"], state["room"], u)
            return F.struct((state["total"] - turn["n"]).alias("total"), (state["room"] - left).alias("room"),
                            F.concat(state["out"], F.array(half(turn, 0, left), half(turn, 1, turn["n"] - left))).alias("out"))

        tree = (turns.select("node", F.explode(F.aggregate("turns", start, take, lambda s: s["out"])).alias("x"))
                .select("x.source", (2 * F.col("node") + F.col("x.half")).alias("node"), "x.n"))
    return (tree.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("node", "n"))).alias("shards"))
            .select("source", F.transform("shards", lambda s: s["n"]).alias("counts")))


def draw_blocks(blocks: DataFrame, seed: int = SEED) -> DataFrame:
    """Draws of every source's blocks, in order, and the shard that each draw goes to.

    ``blocks`` has ``source``, ``block`` and ``size``. Returns ``source``,
    ``block``, ``source_size``, ``target`` and ``shards``, one element per draw.
    """
    by_source = stored(blocks.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sort_array(F.collect_list(F.struct(F.xxhash64("source", "block", F.lit(seed)).alias("order"),
                                             "block", "size"))).alias("blocks")), "mixing_sources")
    targets = source_targets(by_source.select("source", "source_size"))
    rounds = F.floor(F.coalesce(F.col("target") / F.col("source_size"), F.lit(0)) + 1e-9)
    start = F.struct((F.col("target") - F.col("rounds") * F.col("source_size")).alias("room"),
                     F.expr("cast(array() as array<bigint>)").alias("picks"))

    def fit(state: Column, block: Column) -> Column:
        fits = block["size"] <= state["room"]
        return F.struct((state["room"] - F.when(fits, block["size"]).otherwise(0)).alias("room"),
                        F.when(fits, F.concat(state["picks"], F.array(block["block"]))).otherwise(state["picks"]).alias("picks"))

    draws = stored(
        by_source.join(targets.select("source", "target"), "source").withColumn("rounds", rounds)
        .select("source", "source_size", "target", F.concat(
            F.flatten(F.array_repeat(F.transform("blocks", lambda b: b["block"]), F.col("rounds").cast("int"))),
            F.aggregate("blocks", start, fit, lambda s: s["picks"])).alias("draws")), "mixing_draws")
    words = by_source.agg(F.sum("source_size")).first()[0] or 0
    levels = max(1, math.ceil(math.log2(BUDGET * max(words, 1) / SHARD_WORDS))) if words > SHARD_WORDS else 1
    quotas = split_quotas(draws.select("source", F.size("draws").cast("long").alias("quota")), levels, seed)
    stretches = F.flatten(F.transform("counts", lambda n, i: F.array_repeat(i, n.cast("int"))))
    drawn = (draws.join(quotas, "source")
             .select("source", F.explode(F.arrays_zip(F.col("draws").alias("block"), stretches.alias("shard"))).alias("d"))
             .groupBy("source", "d.block").agg(F.sort_array(F.collect_list("d.shard")).alias("shards")))
    return (blocks.join(draws.drop("draws"), "source").join(drawn, ["source", "block"], "left")
            .select("source", "block", "source_size", "target",
                    F.coalesce("shards", F.expr("cast(array() as array<int>)")).alias("shards")))


def _dealt(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    """Every row of ``docs`` as ``doc``, its ``key``, size, and the source and block it belongs to."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(key).alias("key"), word_count(F.col(text)).alias("size"),
                       source_key(F.col(source)).alias("__source"), F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(BLOCKS)).alias("__block"))


def _plan(rows: DataFrame, seed: int) -> DataFrame:
    blocks = rows.groupBy(F.col("__source").alias("source"), F.col("__block").alias("block")).agg(F.sum("size").alias("size"))
    plan = draw_blocks(stored(blocks, "mixing_blocks"), seed)
    return stored(plan.withColumnsRenamed({"source": "__source", "block": "__block"}), "mixing_plan")


def mixing_report(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  seed: int = SEED) -> DataFrame:
    """Per row: ``key``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.

    ``taken`` is the row's size times its number of copies; ``shards`` has the
    output shard of each copy.
    """
    rows = stored(_dealt(docs, key, text, source, seed).drop("doc"), "mixing_rows")
    return rows.join(_plan(rows, seed), ["__source", "__block"]).select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        seed: int = SEED) -> DataFrame:
    """The mixed rows, with the columns of ``docs``: each row as often as it is drawn.

    A shard's rows lie in one partition, in an order shuffled by hash.
    """
    dealt = _dealt(docs, key, text, source, seed)
    plan = _plan(dealt, seed)
    copies = (dealt.join(plan.select("__source", "__block", "shards"), ["__source", "__block"])
              .select("doc", "key", F.posexplode("shards").alias("copy", "shard")))
    return (copies.repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64("key", "copy", F.lit(seed + 1))).select("doc.*"))
