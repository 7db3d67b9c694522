"""Table profiles: completeness, numeric summaries, frequencies, moments and
correlations. Each profile is one aggregate pass over the table; the per-column
results are turned into rows with ``inline`` instead of one job per column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidemark.functions.text import nan_to_null
from tidemark.operators.ordinal import add_ordinal


def _present(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: 1-based ordinal, lower-case type name,
    non-missing count (NaN counts as missing) and the total row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_present(df, f.name)).alias(f"__nn{i}") for i, f in enumerate(df.schema)]
    totals = df.agg(*aggs)
    items = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                      F.lit(f.dataType.simpleString().lower()).alias("column_type"),
                      F.col(f"__nn{i}").alias("non_null"), F.col("__rows").alias("row_count"))
             for i, f in enumerate(df.schema)]
    return totals.select(F.inline(F.array(*items)))


def exact_quantiles(df: DataFrame, cols: Sequence[str],
                    probs: Sequence[float] = (0.25, 0.5, 0.75)) -> dict:
    """Exact quantiles by linear interpolation between the order statistics at
    position q * (n - 1), counted from 0; NULL and NaN are skipped.

    Values of all columns are ranked in one distributed pass (range buckets,
    no single-task sort and no per-value hash map), and only the at most
    ``2 * len(probs)`` order statistics per column reach the driver. Returns
    ``{column: [value per prob]}`` (None for an empty column)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               nan_to_null(F.col(c).cast("double")).alias("v")) for c in cols])
    long = df.select(F.inline(pairs)).where(F.col("v").isNotNull())
    sizes = {r["column_name"]: r["n"] for r in
             long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {}
    for c, n in sizes.items():
        positions = set()
        for q in probs:
            pos = q * (n - 1)
            positions.update({math.floor(pos), math.ceil(pos)})
        wanted[c] = sorted(positions)
    if not wanted:
        return {c: [None] * len(probs) for c in cols}
    # Equal values are counted first, so a frequent one is a single row.
    counted = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    ranked = add_ordinal(counted, [F.col("v")], F.col("v"), partition_cols=["column_name"],
                         out_col="first", weight="n")
    cond = F.lit(False)
    for c, ranks in wanted.items():
        for r in ranks:
            cond = cond | ((F.col("column_name") == c) & (F.col("first") <= r) & (F.col("first") + F.col("n") > r))
    picked = {(row["column_name"], r): row["v"] for row in ranked.where(cond).collect()
              for r in wanted[row["column_name"]] if row["first"] <= r < row["first"] + row["n"]}
    out = {}
    for c in cols:
        n = sizes.get(c, 0)
        if not n:
            out[c] = [None] * len(probs)
            continue
        vals = []
        for q in probs:
            pos = q * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = picked[(c, lo)], picked[(c, hi)]
            vals.append(a + (b - a) * (pos - lo))
        out[c] = vals
    return out


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact linearly interpolated quartiles and max
    per column; NULL and NaN are skipped. All statistics are doubles."""
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
                 F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    quartiles = exact_quantiles(df, cols)
    items = []
    for i, c in enumerate(cols):
        q = [F.lit(v).cast("double") for v in quartiles[c]]
        items.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                              F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                              F.col(f"min{i}").alias("min"), q[0].alias("p25"),
                              q[1].alias("p50"), q[2].alias("p75"),
                              F.col(f"max{i}").alias("max")))
    return wide.select(F.inline(F.array(*items)))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, count, rank`` for each non-null value (cast to text);
    rank is 1-based by count descending, then value ascending."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    long = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = add_ordinal(counts, [F.desc("count"), F.asc("value")], -F.col("count"),
                         partition_cols=["column_name"], out_col="rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """``column_name, q, n, value``: exact n and a value whose rank is within
    n / accuracy of q * n (Greenwald-Khanna sketch, mergeable across tasks)."""
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, list(probs), accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("q"),
                      F.col(f"n{i}").alias("n"), F.col(f"q{i}")[j].alias("value"))
             for i, c in enumerate(cols) for j, p in enumerate(probs)]
    return wide.select(F.inline(F.array(*items)))


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair of columns.

    ``model_a, model_b, n, corr``: n counts rows where both are non-null; corr is
    NULL when n < 2 or either side is constant over those rows. One aggregate
    pass computes each unordered pair once, so corr(a, b) = corr(b, a) exactly."""
    aggs = []
    index = {}
    for i, a in enumerate(cols):
        for b in cols[i:]:
            j = len(index)
            index[(a, b)] = index[(b, a)] = j
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            aggs += [F.count(x).alias(f"n{j}"), F.covar_samp(x, y).alias(f"c{j}"),
                     F.stddev_samp(x).alias(f"sx{j}"), F.stddev_samp(y).alias(f"sy{j}")]
    wide = df.agg(*aggs)
    items = []
    for a in cols:
        for b in cols:
            j = index[(a, b)]
            denom = F.col(f"sx{j}") * F.col(f"sy{j}")
            ok = (F.col(f"n{j}") >= 2) & (denom > 0)
            corr = F.when(ok, F.lit(1.0) if a == b else F.col(f"c{j}") / denom)
            items.append(F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                                  F.col(f"n{j}").alias("n"), corr.alias("corr")))
    return wide.select(F.inline(F.array(*items)))
