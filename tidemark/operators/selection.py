"""One-way ANOVA F scores and top-k feature selection over an array column.

One grouped aggregate per label class (count, mean, population variance,
min and max of every feature position) carries all the data-dependent work;
combining the classes is a tiny second step. The selected positions are
bounded state (at most the feature count) and the fitted selector is a pure
projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_moments(df: DataFrame, features_col: str, label_col: str, width: int) -> DataFrame:
    """Per label class: n, and per feature position mean, var_pop, min, max."""
    x = [F.col(features_col)[i] for i in range(width)]
    return (df.where(F.col(label_col).isNotNull())
              .groupBy(label_col)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.array(*[F.avg(v) for v in x]).alias("means"),
                   F.array(*[F.var_pop(v) for v in x]).alias("vars"),
                   F.array(*[F.min(v) for v in x]).alias("mins"),
                   F.array(*[F.max(v) for v in x]).alias("maxs")))


def anova_scores(df: DataFrame, features_col: str, label_col: str,
                 names: Sequence[str]) -> DataFrame:
    """``feature, position (1-based), f_score, separable`` for every position.

    f_score = (SSB / (g - 1)) / (SSW / (n - g)); NULL when the feature is
    constant, fewer than two classes are present, or the ratio is undefined.
    When SSW = 0 and SSB > 0 the score is NULL and ``separable`` is true.
    """
    width = len(names)
    moments = class_moments(df, features_col, label_col, width)
    long = moments.select(
        "n", F.posexplode(F.arrays_zip("means", "vars", "mins", "maxs")).alias("pos", "s"))
    grand = Window.partitionBy("pos")
    long = long.withColumn("grand", F.sum(F.col("n") * F.col("s.means")).over(grand)
                           / F.sum("n").over(grand))
    per = (long.groupBy("pos")
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("g"),
                    F.sum(F.col("n") * (F.col("s.means") - F.col("grand")) ** 2).alias("ssb"),
                    F.sum(F.col("n") * F.col("s.vars")).alias("ssw"),
                    F.min("s.mins").alias("lo"), F.max("s.maxs").alias("hi")))
    constant = F.col("lo") == F.col("hi")
    defined = (~constant) & (F.col("g") >= 2) & (F.col("n") > F.col("g"))
    f = F.when(defined & (F.col("ssw") > 0),
               (F.col("ssb") / (F.col("g") - 1)) / (F.col("ssw") / (F.col("n") - F.col("g"))))
    separable = defined & (F.col("ssw") == 0) & (F.col("ssb") > 0)
    name_arr = F.array(*[F.lit(n) for n in names])
    return per.select(F.element_at(name_arr, F.col("pos") + 1).alias("feature"),
                      (F.col("pos") + 1).cast("int").alias("position"),
                      f.alias("f_score"), F.coalesce(separable, F.lit(False)).alias("separable"))


def rank_scores(scores: DataFrame) -> DataFrame:
    """Rank features: separable first, then F descending, undefined last; ties
    favour the later column. Adds ``rank`` (1 = best); at most one row per feature."""
    order = [F.desc("separable"), F.desc_nulls_last("f_score"), F.desc("position")]
    return scores.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_positions(scores: DataFrame, k: int) -> list[int]:
    """1-based positions of the k best features, in original order."""
    rows = rank_scores(scores).where(F.col("rank") <= k).select("position").collect()
    return sorted(r[0] for r in rows)


def slice_array(features_col: str, positions: Sequence[int]):
    """Keep the given 1-based positions of an array column, in that order."""
    return F.array(*[F.col(features_col)[p - 1] for p in positions])


class TopKSelector(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the k features with the largest ANOVA F scores, in original order."""

    k = Param(Params._dummy(), "k", "number of features kept", TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "array column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "selected array column", TypeConverters.toString)
    names = Param(Params._dummy(), "names", "feature names", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, k=10, featuresCol="features", labelCol="label",
                 outputCol="selected", names=None):
        super().__init__()
        self._setDefault(k=10, featuresCol="features", labelCol="label", outputCol="selected")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "TopKSelectorModel":
        scores = anova_scores(df, self.getOrDefault(self.featuresCol),
                              self.getOrDefault(self.labelCol), self.getOrDefault(self.names))
        model = TopKSelectorModel()
        model._set(positions=top_k_positions(scores, self.getOrDefault(self.k)),
                   featuresCol=self.getOrDefault(self.featuresCol),
                   outputCol=self.getOrDefault(self.outputCol))
        return model


class TopKSelectorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    positions = Param(Params._dummy(), "positions", "kept 1-based positions", TypeConverters.toListInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "array column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "selected array column", TypeConverters.toString)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol),
                             slice_array(self.getOrDefault(self.featuresCol),
                                         self.getOrDefault(self.positions)))
