"""Exact row ordinals without a single-task global sort.

``row_number()`` over a window with no (or a two-valued) partition runs in one
task. Instead, rows are cut into range buckets of the leading order value
(boundaries from ``percentile_approx``), each (group, bucket) is counted, the
small table of counts becomes cumulative offsets, and the ordinal is the offset
plus ``row_number()`` inside the bucket. Every step is distributed: a bucket
holds about ``n / buckets`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 65_536
MAX_SENT_OFFSETS = 10_000     # up to this many offsets are sent to the rows instead of shuffling these again


def add_ordinal(df: DataFrame, order: Sequence[Column], lead: Column,
                partition_cols: Sequence[str] = (), out_col: str = "ordinal",
                rows: int | None = None, rows_per_bucket: int = ROWS_PER_BUCKET,
                weight: str | None = None) -> DataFrame:
    """Add a 0-based ordinal per partition group, following ``order``.

    ``lead`` is a numeric expression that never decreases along ``order`` (for
    example the first order column, or its negation for a descending order);
    only it is used to cut buckets. Ties on ``order`` are broken arbitrarily, so
    give a unique tie-breaker last for a deterministic result. ``rows`` (the row
    count, if known) sets the bucket count so that a bucket holds about
    ``rows_per_bucket`` rows; a table that fits one bucket needs no boundaries.
    With ``weight``, a column of counts, each row stands for that many equal rows and
    gets the ordinal of the first of them.
    """
    parts = list(partition_cols)
    n = df.count() if rows is None else rows
    buckets = min(MAX_BUCKETS, max(1, math.ceil(n / rows_per_bucket)))
    if buckets == 1:
        within = Window.partitionBy(*parts).orderBy(*order)
        return df.withColumn(out_col, _before(within, weight).cast("bigint"))
    work = df.withColumn("__lead", lead.cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = work.agg(F.percentile_approx("__lead", probs, 10 * buckets)).first()[0] or []
    splits = [float("-inf")] + sorted({float(b) for b in bounds if b is not None}) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="__lead", outputCol="__bucket",
                          handleInvalid="keep").transform(work)
    counts = bucketed.groupBy(*parts, "__bucket").agg(
        F.sum(F.col(weight) if weight else F.lit(1)).alias("__cnt"))
    w_off = Window.partitionBy(*parts).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__cnt").over(w_off), F.lit(0)))
    few = offsets.drop("__cnt").limit(MAX_SENT_OFFSETS + 1).collect()
    if len(few) <= MAX_SENT_OFFSETS:
        offsets = F.broadcast(df.sparkSession.createDataFrame(few, offsets.drop("__cnt").schema))
    within = Window.partitionBy(*parts, "__bucket").orderBy(*order)
    ranked = bucketed.withColumn("__rn", _before(within, weight))
    # Null groups and null leading values join too.
    keys = [*parts, "__bucket"]
    offsets = offsets.drop("__cnt").withColumnsRenamed({k: f"__of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys]
    return (ranked.join(offsets, same).withColumn(out_col, (F.col("__offset") + F.col("__rn")).cast("bigint"))
            .drop("__lead", "__bucket", "__rn", "__offset", *[f"__of_{k}" for k in keys]))


def _before(order: WindowSpec, weight: str | None) -> Column:
    """Number of rows before the current one in ``order``."""
    if weight is None:
        return F.row_number().over(order) - 1
    return F.sum(weight).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(weight)
