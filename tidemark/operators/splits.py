"""Reproducible hold-out splits and stratified folds.

Membership depends only on the seed and the key values (and the label for
stratified folds), never on row order, file layout or partitioning: rows are
ordered by a seeded hash of the key, with the key itself as tie-breaker, and
exact ordinals come from the distributed ``add_ordinal``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordinal import add_ordinal

HASH_BITS = 60
PART_BITS = 12      # leading bits by which hashes are counted


def seeded_hash(key: str | Column, seed: int) -> Column:
    """A 60-bit non-negative integer from md5('<seed>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _last_of(hashes: DataFrame, m: int) -> tuple | None:
    """``h`` and ``k`` of the m-th row in their order; None if the next row equals it."""
    part = F.shiftright("h", HASH_BITS - PART_BITS)
    before = 0
    for row in sorted(hashes.groupBy(part.alias("part")).count().collect(), key=lambda r: -1 if r["part"] is None else r["part"]):
        if before + row["count"] >= m:
            break
        before += row["count"]
    # One part holds about a 4,096th of the rows.
    equal = hashes.where(part.eqNullSafe(F.lit(row["part"]))).groupBy("h", "k").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy("h", "k"))
    last = equal.select("h", "k", upto.alias("upto")).where(F.col("upto") >= m - before).orderBy("upto").first()
    return (last["h"], last["k"]) if last["upto"] == m - before else None


def holdout(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 7132016,
            out_col: str = "in_holdout") -> DataFrame:
    """Flag exactly ceil(fraction * n) rows, the ones with the smallest seeded hash.

    The hash and key of the last flagged row are found by counting, so rows need no
    ordinals and stay where they are, unless that row has copies which are not flagged."""
    n = df.count()
    m = math.ceil(fraction * n)
    h = seeded_hash(key, seed)
    if m == 0:
        return df.withColumn(out_col, F.lit(False))
    last = _last_of(df.select(h.alias("h"), F.col(key).alias("k")), m)
    if last is not None:
        kinds = ("bigint", df.schema[key].dataType)
        end = F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(last, kinds, "hk")])
        return df.withColumn(out_col, F.struct(h.alias("h"), F.col(key).alias("k")) <= end)
    ranked = add_ordinal(df.withColumn("__h", h), [F.col("__h"), F.col(key)], F.col("__h"),
                         out_col="__ord", rows=n)
    return ranked.withColumn(out_col, F.col("__ord") < F.lit(m)).drop("__h", "__ord")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 10, seed: int | None = None,
                     out_col: str = "fold") -> DataFrame:
    """Assign folds 0..k-1 within each label class.

    With a seed, rows of a class are shuffled by the seeded hash and dealt out
    round-robin, so fold sizes within a class differ by at most one. Without a
    seed, each class in key order is cut into contiguous chunks: the first
    ``m mod k`` folds take ``m div k + 1`` rows, the others ``m div k``.
    """
    if seed is not None:
        h = seeded_hash(key, seed)
        ranked = add_ordinal(df.withColumn("__h", h), [F.col("__h"), F.col(key)], F.col("__h"),
                             partition_cols=[label], out_col="__ord")
        return ranked.withColumn(out_col, (F.col("__ord") % k).cast("int")).drop("__h", "__ord")
    ranked = add_ordinal(df, [F.col(key)], F.col(key), partition_cols=[label], out_col="__ord")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__m"))
    ranked = ranked.join(sizes, [label], "inner")
    q = F.floor(F.col("__m") / k)
    r = F.col("__m") % k
    big = r * (q + 1)
    fold = F.when(F.col("__ord") < big, F.floor(F.col("__ord") / (q + 1))).otherwise(
        r + F.floor((F.col("__ord") - big) / q))
    return ranked.withColumn(out_col, fold.cast("int")).drop("__ord", "__m")
