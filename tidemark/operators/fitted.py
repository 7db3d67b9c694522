"""Cleaning stages that learn from data: group-mean imputation, rare-level
grouping and standardisation.

Each is a ``pyspark.ml`` Estimator whose fitted Model holds only bounded state
(group means, a vocabulary, two moments per column) as JSON parameters, so it
persists with ``save``/``load`` and transforms without a shuffle: column
expressions, or a broadcast of the capped state when it has many groups. The
state is gathered by one aggregate; a hard cap on its size keeps the driver
safe, and above the cap the model keeps the statistics as a DataFrame, joins
instead, and saves them as a Parquet table beside its parameters.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import nan_to_null

DEFAULT_MAX_GROUPS = 4096
# Up to this many groups a CASE expression is cheapest; beyond it the fitted
# means (at most maxGroups rows) are broadcast and joined.
CASE_GROUPS = 64


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance._table is not None:
            self.instance._table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str):
        model = super().load(path)
        if model.getOrDefault(model.hasTable):
            model._table = SparkSession.active().read.parquet(f"{path}/table")
        return model


class _WithTable(DefaultParamsReadable, DefaultParamsWritable, Params):
    """A fitted model whose statistics may be too many for a parameter."""

    hasTable = Param(Params._dummy(), "hasTable", "whether the statistics are a table", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._table = None
        self._setDefault(hasTable=False)

    def _keep_table(self, table: DataFrame) -> None:
        self._table = table
        self._set(hasTable=True)

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


def _eq(col: str, value) -> Column:
    return F.col(col) == F.lit(value)


def _case_lookup(keys: list[str], rows: list[list]) -> Column:
    """CASE over literal key tuples; a NULL key part matches nothing."""
    expr = None
    for row in rows:
        cond = None
        for k, v in zip(keys, row[:-1]):
            c = _eq(k, v)
            cond = c if cond is None else cond & c
        value = F.lit(row[-1])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None)


class _ImputerParams(Params):
    inputCol = Param(Params._dummy(), "inputCol", "column to fill", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "filled column", TypeConverters.toString)
    groupCols = Param(Params._dummy(), "groupCols", "grouping columns", TypeConverters.toListString)
    filledCol = Param(Params._dummy(), "filledCol", "flag column: value was filled in",
                      TypeConverters.toString)
    maxGroups = Param(Params._dummy(), "maxGroups", "largest group count kept as literals",
                      TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(maxGroups=DEFAULT_MAX_GROUPS, filledCol="")


class GroupMeanImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill missing values (NULL or NaN) with the mean of known values in the
    same group. Rows whose group key has a NULL part, or whose group has no known
    value, stay missing; known values never change."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, groupCols=None, filledCol="",
                 maxGroups=DEFAULT_MAX_GROUPS):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "GroupMeanImputerModel":
        keys = self.getOrDefault(self.groupCols)
        value = nan_to_null(self.getOrDefault(self.inputCol))
        known = df.where(value.isNotNull())
        for k in keys:
            known = known.where(F.col(k).isNotNull())
        stats = known.groupBy(*keys).agg(F.avg(value).alias("__mean"))
        cap = self.getOrDefault(self.maxGroups)
        rows = stats.limit(cap + 1).collect()
        model = GroupMeanImputerModel()
        self._copyValues(model)
        if len(rows) <= cap:
            model._set(means=[[*r[:-1], float(r[-1])] for r in rows])
        else:
            model._keep_table(stats)
        return model


class GroupMeanImputerModel(_WithTable, Model, _ImputerParams):
    means = Param(Params._dummy(), "means", "group key values followed by the mean",
                  TypeConverters.identity)

    def __init__(self):
        super().__init__()
        self._setDefault(means=[])

    def _transform(self, df: DataFrame) -> DataFrame:
        keys = self.getOrDefault(self.groupCols)
        src = self.getOrDefault(self.inputCol)
        out = self.getOrDefault(self.outputCol) or src
        flag = self.getOrDefault(self.filledCol)
        value = nan_to_null(src)
        means = self.getOrDefault(self.means)
        joined = self._table is not None or len(means) > CASE_GROUPS
        if self._table is not None:
            df = df.join(self._table, keys, "left")
            mean = F.col("__mean")
        elif joined:
            schema = df.select(*keys).schema.add("__mean", "double")
            table = df.sparkSession.createDataFrame([tuple(r) for r in means], schema)
            df = df.join(F.broadcast(table), keys, "left")
            mean = F.col("__mean")
        else:
            mean = _case_lookup(keys, means)
        if flag:
            df = df.withColumn(flag, value.isNull() & mean.isNotNull())
        df = df.withColumn(out, F.coalesce(value, mean.cast("double")))
        return df.drop("__mean") if joined else df


class _RareParams(Params):
    inputCol = Param(Params._dummy(), "inputCol", "categorical column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "grouped column", TypeConverters.toString)
    minCount = Param(Params._dummy(), "minCount", "levels seen fewer times become other",
                     TypeConverters.toInt)
    otherLabel = Param(Params._dummy(), "otherLabel", "label for rare levels", TypeConverters.toString)
    maxLevels = Param(Params._dummy(), "maxLevels", "largest vocabulary kept as literals",
                      TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(minCount=5, otherLabel="Other", maxLevels=100_000)


class RareLevelGrouper(Estimator, _RareParams, DefaultParamsReadable, DefaultParamsWritable):
    """Levels seen fewer than ``minCount`` times at fit time become ``otherLabel``;
    levels never seen at fit time do too; NULL stays NULL."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, minCount=5, otherLabel="Other",
                 maxLevels=100_000):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "RareLevelGrouperModel":
        c = self.getOrDefault(self.inputCol)
        # NULL is left out after counting: a filter before it would derive the column twice.
        kept = df.groupBy(c).count().where(F.col("count") >= self.getOrDefault(self.minCount)).select(c)
        cap = self.getOrDefault(self.maxLevels)
        rows = [r for r in kept.limit(cap + 2).collect() if r[0] is not None]
        model = RareLevelGrouperModel()
        self._copyValues(model)
        if len(rows) <= cap:
            model._set(levels=sorted(r[0] for r in rows))
        else:
            model._keep_table(kept.where(F.col(c).isNotNull()))
        return model


class RareLevelGrouperModel(_WithTable, Model, _RareParams):
    levels = Param(Params._dummy(), "levels", "levels kept as they are", TypeConverters.identity)

    def __init__(self):
        super().__init__()
        self._setDefault(levels=[])

    def _transform(self, df: DataFrame) -> DataFrame:
        c = self.getOrDefault(self.inputCol)
        out = self.getOrDefault(self.outputCol) or c
        other = F.lit(self.getOrDefault(self.otherLabel))
        if self._table is None:
            known = F.col(c).isin(self.getOrDefault(self.levels))
            return df.withColumn(out, F.when(F.col(c).isNull(), F.lit(None))
                                 .when(known, F.col(c)).otherwise(other))
        kept = self._table.withColumn("__kept", F.lit(True))
        df = df.join(kept, c, "left")
        return (df.withColumn(out, F.when(F.col(c).isNull(), F.lit(None))
                              .when(F.col("__kept"), F.col(c)).otherwise(other))
                  .drop("__kept"))


class _ScalerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "scaled columns", TypeConverters.toListString)


class Standardizer(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """z-score with the fitted mean and sample standard deviation (n - 1).

    NULL stays NULL; a standard deviation of 0 or an undefined one (fewer than
    two values) gives NULL for the whole column."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "StandardizerModel":
        cols = self.getOrDefault(self.inputCols)
        aggs = []
        for c in cols:
            v = nan_to_null(c)
            aggs += [F.count(v), F.avg(v), F.stddev_samp(v)]
        row = df.agg(*aggs).first()
        moments = []
        for i, _ in enumerate(cols):
            n, mean, std = row[3 * i], row[3 * i + 1], row[3 * i + 2]
            moments.append([int(n), mean, std if n >= 2 else None])
        model = StandardizerModel()
        self._copyValues(model)
        model._set(moments=moments)
        return model


class StandardizerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    moments = Param(Params._dummy(), "moments", "[n, mean, std] per column", TypeConverters.identity)

    def __init__(self):
        super().__init__()
        self._setDefault(moments=[])

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        outs = self.getOrDefault(self.outputCols)
        exprs = {}
        for c, o, (n, mean, std) in zip(cols, outs, self.getOrDefault(self.moments)):
            if std is None or std == 0 or mean is None:
                exprs[o] = F.lit(None).cast("double")
            else:
                exprs[o] = (nan_to_null(c) - F.lit(mean)) / F.lit(std)
        return df.withColumns(exprs)
