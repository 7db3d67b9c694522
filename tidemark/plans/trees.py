"""Tree-ensemble queries: forests scored out of bag, boosted trees on log and
exponential loss, and their stepwise searches, on the 28 base features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.models.forests import FitRows, fit_forest, fit_rows, forest_scorer, out_of_bag
from tidemark.models.pattern_boosting import fit_boosting, pattern_scorer
from tidemark.operators.splits import stratified_folds
from tidemark.plans import manifest as M
from tidemark.plans.learners import MODEL_SEED, feature_rows
from tidemark.session import work_path
from tidemark.sources.tables import materialize
from tidemark.tuning import stepwise as S

FOREST_BASE = {"trees": 100, "criterion": "gini", "max_features": "sqrt", "max_depth": None,
               "min_split": 2, "min_leaf_fraction": 0.0, "max_leaves": None}
BOOSTING_BASE = {"loss": "deviance", "rate": 0.1, "trees": 100, "max_depth": 3, "min_split": 2,
                 "min_leaf": 1, "min_leaf_fraction": 0.0, "subsample": 1.0, "max_leaves": None}


def split_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Training part and holdout of the base features."""
    rows = feature_rows(spark, root, crossed=False)
    return rows.where(~F.col("in_holdout")), rows.where(F.col("in_holdout"))


# --- forests ------------------------------------------------------------------------

def forest_oob_accuracy(spark: SparkSession, root: str, trees: int = 100) -> DataFrame:
    """``trees, rows_scored, oob_accuracy`` of a forest on the training part."""
    train, _ = split_rows(spark, root)
    found = out_of_bag(fit_rows(train, M.KEY), [(FOREST_BASE, [{}])], trees, MODEL_SEED).iloc[-1]
    return spark.createDataFrame([(trees, int(found["rows_scored"]), float(found["oob_accuracy"]))],
                                 "trees int, rows_scored long, oob_accuracy double")


def trials_frame(spark: SparkSession, trials: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(t["stage"], t["candidate"], t["param"], t["value"], t["score"], t["chosen"]) for t in trials],
        "stage int, candidate int, param string, value string, score double, chosen boolean")


def forest_search(rows: FitRows, stages=S.FOREST_STAGES):
    return S.stepwise(stages, FOREST_BASE, forest_scorer(rows, MODEL_SEED))


def forest_stepwise_search(spark: SparkSession, root: str) -> DataFrame:
    """Stepwise forest tuning scored out of bag; the final parameters are refitted
    on the whole training part and the model is saved."""
    train, _ = split_rows(spark, root)
    rows = fit_rows(train, M.KEY)
    params, trials = forest_search(rows)
    fit_forest(rows, params, MODEL_SEED).save(work_path(spark, "models", "forest_search", fresh=True))
    return trials_frame(spark, trials)


def random_forest_fit(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    train, holdout = split_rows(spark, root)
    model = fit_forest(fit_rows(train, M.KEY), {**FOREST_BASE, **(params or {})}, MODEL_SEED)
    model.save(work_path(spark, "models", "random_forest", fresh=True))
    return model.transform(holdout).select(M.KEY, "probability", F.col("prediction").cast("int"))


# --- boosting -----------------------------------------------------------------------

def boosting_search(train: DataFrame, stages=S.BOOSTING_STAGES, base=BOOSTING_BASE, k: int = 10):
    """Stepwise search over boosted trees by accuracy on ordered stratified folds."""
    folded = materialize(stratified_folds(train, M.KEY, "label", k), work_path(train.sparkSession, "folded_rows", fresh=True))
    return S.stepwise(stages, base, pattern_scorer(folded, MODEL_SEED))


def boosting_stepwise_search(spark: SparkSession, root: str) -> DataFrame:
    """Stepwise tuning of boosted trees; the final parameters are refitted on the whole
    training part and the model is saved."""
    train, _ = split_rows(spark, root)
    params, trials = boosting_search(train)
    fit_boosting(train, params, MODEL_SEED).save(work_path(spark, "models", "boosting_search", fresh=True))
    return trials_frame(spark, trials)


def boosted_trees_deviance(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Holdout probabilities of trees boosted on the log loss."""
    train, holdout = split_rows(spark, root)
    model = fit_boosting(train, {**BOOSTING_BASE, **(params or {})}, MODEL_SEED)
    chance = 1 / (1 + F.exp(-F.col("score")))
    return model.transform(holdout).select(M.KEY, chance.alias("probability"), (chance > 0.5).cast("int").alias("prediction"))


def boosted_trees_exponential(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Holdout scores of trees boosted on the exponential loss."""
    train, holdout = split_rows(spark, root)
    model = fit_boosting(train, {**BOOSTING_BASE, "loss": "exponential", **(params or {})}, MODEL_SEED)
    return model.transform(holdout).select(M.KEY, "score", F.col("prediction").cast("int"))
