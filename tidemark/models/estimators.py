"""``pyspark.ml`` Estimators for the learners, so they compose with
``TopKSelector`` in a ``Pipeline`` and persist like any other stage.

Each reads an ``ARRAY<DOUBLE>`` features column and a 0/1 label column and
fits with the same distributed code the batched searches use.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.models import bayes, kernel, logistic
from tidemark.models.foldstats import fold_class_moments, pool
from tidemark.operators.selection import TopKSelector


class _LearnerParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "array column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", TypeConverters.toString)

    def _width(self, df: DataFrame) -> int:
        return df.select(F.size(self.getOrDefault(self.featuresCol))).first()[0]


class GaussianBayes(Estimator, _LearnerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Gaussian naive Bayes over every position of the features array."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> bayes.GaussianBayesModel:
        col = self.getOrDefault(self.featuresCol)
        width = self._width(df)
        moments = fold_class_moments(df, col, self.getOrDefault(self.labelCol), None, width)
        return bayes.model_from_pooled(pool(moments), list(range(width)), features_col=col)


class PenalizedLogistic(Estimator, _LearnerParams, DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression with the intercept penalised like a weight."""

    C = Param(Params._dummy(), "C", "inverse penalty", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", C=1.0):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", C=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> logistic.LogisticModel:
        col = self.getOrDefault(self.featuresCol)
        positions = list(range(self._width(df)))
        (theta,) = logistic.fit_batch(df, [logistic.Spec(None, positions, self.getOrDefault(self.C))],
                                      features_col=col, label_col=self.getOrDefault(self.labelCol))
        return logistic.model_of(theta, positions, features_col=col)


class RandomFeatureKernel(Estimator, _LearnerParams, DefaultParamsReadable, DefaultParamsWritable):
    """RBF-kernel least-squares classifier on random Fourier features."""

    C = Param(Params._dummy(), "C", "inverse penalty", TypeConverters.toFloat)
    gamma = Param(Params._dummy(), "gamma", "RBF width; 0 means 1 / width", TypeConverters.toFloat)
    components = Param(Params._dummy(), "components", "random features", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the random basis", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", C=1.0, gamma=0.0,
                 components=kernel.DEFAULT_COMPONENTS, seed=7112016):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", C=1.0, gamma=0.0,
                         components=kernel.DEFAULT_COMPONENTS, seed=7112016)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> kernel.KernelModel:
        col = self.getOrDefault(self.featuresCol)
        width = self._width(df)
        gamma = self.getOrDefault(self.gamma) or 1.0 / width
        spec = kernel.KernelSpec(None, list(range(width)), [self.getOrDefault(self.C)], gamma)
        (thetas,) = kernel.fit_batch(df, [spec], width, self.getOrDefault(self.seed),
                                     self.getOrDefault(self.components), col,
                                     self.getOrDefault(self.labelCol))
        return kernel.model_of(thetas[0], spec.positions, width, self.getOrDefault(self.components),
                               self.getOrDefault(self.seed), gamma, features_col=col)


def selecting_pipeline(k: int, classifier: Estimator, names: list[str],
                       features_col: str = "features", label_col: str = "label") -> Pipeline:
    """Top-k ANOVA selection followed by the classifier on the selected array;
    fitting the pipeline refits the selection on whatever rows it is given."""
    selector = TopKSelector(k=k, featuresCol=features_col, labelCol=label_col,
                            outputCol="selected", names=names)
    classifier._set(featuresCol="selected")
    return Pipeline(stages=[selector, classifier])
