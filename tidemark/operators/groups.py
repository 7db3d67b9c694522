"""Group statistics put back on the rows: counts, peer counts, group means.

A grouped statistic is always aggregated first (partial aggregation happens
map-side, so a hot key never reaches one reducer as raw rows) and then joined
back to the rows. The join is where a hot key would hurt: every row of the key
lands in one task. ``attach_by_key`` therefore splits keys holding a large share
of the rows out into a broadcast join. The number of such keys is bounded by
construction (at most ``max_hot`` keys can each hold ``1/max_hot`` of the
rows), so the broadcast side has a proven size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

DEFAULT_MAX_HOT = 1000
MIN_HOT_ROWS = 10_000


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def key_counts(df: DataFrame, keys: Sequence[str], out_col: str = "n") -> DataFrame:
    """Rows per key combination; rows with a NULL key part are not counted."""
    return df.where(_all_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))


def attach_by_key(df: DataFrame, stats: DataFrame, keys: Sequence[str], weight_col: str,
                  max_hot: int = DEFAULT_MAX_HOT, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Left-join ``stats`` (one row per key) onto ``df`` with hot keys split out.

    ``weight_col`` in ``stats`` is the number of ``df`` rows behind each key. The
    stats are checkpointed once, their total is read, and keys holding at least
    ``max(total / max_hot, min_hot_rows)`` rows go through a broadcast hash join;
    the rest take an ordinary shuffle join that no longer has a dominant key.
    """
    ensure_checkpoint_dir(stats.sparkSession)
    stats = stats.checkpoint(eager=True)
    total = stats.agg(F.sum(weight_col)).first()[0] or 0
    threshold = max(math.ceil(total / max_hot), min_hot_rows)
    hot = stats.where(F.col(weight_col) >= threshold)
    if hot.limit(1).count() == 0:
        return df.join(stats, list(keys), "left")
    hot_b = F.broadcast(hot)
    hot_rows = df.join(hot_b, list(keys), "inner")
    cold_rows = (df.join(F.broadcast(hot.select(*keys)), list(keys), "left_anti")
                   .join(stats.where(F.col(weight_col) < threshold), list(keys), "left"))
    return hot_rows.unionByName(cold_rows)


def attach_key_count(df: DataFrame, keys: Sequence[str], out_col: str,
                     count_from: DataFrame | None = None, offset: int = 0) -> DataFrame:
    """Each row gets the number of rows (of ``count_from``, default ``df``) sharing
    its key, plus ``offset``. A NULL key part gives NULL."""
    source = df if count_from is None else count_from
    counts = key_counts(source.select(*keys), keys, "__n")
    out = attach_by_key(df, counts, keys, "__n")
    value = F.col("__n") + F.lit(offset) if offset else F.col("__n")
    return out.withColumn(out_col, F.when(_all_present(keys), value).cast("bigint")).drop("__n")


def peer_count(df: DataFrame, key: str, out_col: str = "peer_count",
               pool: DataFrame | None = None) -> DataFrame:
    """Number of other rows with the same key (the row itself excluded).

    With ``pool`` the count is taken over the pool, which must contain the rows
    of ``df`` (for example training and scoring records together).
    """
    return attach_key_count(df, [key], out_col, count_from=pool, offset=-1)


def group_count(df: DataFrame, key: str, out_col: str) -> DataFrame:
    """Frequency of each value of ``key`` put on its rows."""
    return attach_key_count(df, [key], out_col)
