"""All versions of the passengers' records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.plans import manifest as M
from tidemark.plans.cleaning import publish
from tidemark.sources.tables import read_parquet_table


def version_history(records: DataFrame, key: str = M.KEY, version: str = M.VERSION, loaded: str = "loaded_at") -> DataFrame:
    """Number, period of validity and changed columns of every version of each key's record.

    A row that was delivered again counts once. Columns are compared with the version
    before; null and NaN are both missing and equal each other."""
    columns = [c for c in records.columns if c not in (key, version, loaded)]
    kinds = dict(records.dtypes)
    known = lambda c: T.nan_to_null(c) if kinds[c] in ("double", "float") else F.col(c)
    order = Window.partitionBy(key).orderBy(version)
    changed = F.filter(F.array(*(F.when(~known(c).eqNullSafe(F.lag(known(c)).over(order)), F.lit(c)) for c in columns)), lambda c: c.isNotNull())
    number = F.row_number().over(order)
    return (records.dropDuplicates([key, version])
            .select(key, number.alias("version"), F.col(version).alias("valid_from"), F.lead(version).over(order).alias("valid_to"),
                    F.when(number > 1, changed).otherwise(F.array().cast("array<string>")).alias("changed"), *columns, loaded))


def manifest_version_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of the labelled manifest, written as a table: any past state is the
    rows with ``valid_from <= t`` and ``valid_to`` after ``t`` or missing."""
    return publish(spark, version_history(read_parquet_table(spark, root, "manifest_train")), "manifest_history")
