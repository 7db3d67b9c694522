"""Record-version handling: keep the latest version of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows equal in the key and ``order_col`` are exact copies, so the choice among
    them does not matter. The plan is a single hash shuffle on the key; Spark
    places a partial top-1 (``WindowGroupLimit``) before the exchange, so
    repeated deliveries are dropped map-side. Column order and types are kept.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))
