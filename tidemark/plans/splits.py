"""Hold-out split and fold assignment queries over current labelled passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.splits import holdout, stratified_folds
from tidemark.plans import manifest as M
from tidemark.plans.cleaning import current_train

SPLIT_SEED = 7132016
HOLDOUT_FRACTION = 0.1
FOLDS = 10


def with_holdout(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return holdout(df, M.KEY, HOLDOUT_FRACTION, seed)


def training_part(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows not held out."""
    return with_holdout(df, seed).where(~F.col("in_holdout")).drop("in_holdout")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    ids = current_train(spark, root).select(M.KEY)
    return with_holdout(ids)


def shuffled_stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    part = training_part(current_train(spark, root).select(M.KEY, "survived"))
    return stratified_folds(part, M.KEY, "survived", FOLDS, seed=SPLIT_SEED).select(
        M.KEY, "survived", "fold")


def ordered_stratified_folds(spark: SparkSession, root: str, k: int = FOLDS) -> DataFrame:
    ids = current_train(spark, root).select(M.KEY, "survived")
    return stratified_folds(ids, M.KEY, "survived", k).select(M.KEY, "survived", "fold")
