"""Logged tuning trials: candidate scores, stage winners and leaderboards.

A logged run is replayed with the same rules the live searches use: a
candidate's score is the mean over its distinct folds, scores compare after
rounding to 12 decimals, the first best candidate wins (the last best in the
forest's min-rows-to-split stage), and a search's final stage is adopted only
when it strictly beats the stage before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_parquet_table
from tidemark.tuning.rules import LAST_BEST_STAGES, LAST_STAGE_OF

TRIALS = "tuning_trials"
STAGE_KEYS = ["run_id", "learner", "stage"]
CANDIDATE_KEYS = STAGE_KEYS + ["candidate"]


def candidate_scores(trials: DataFrame) -> DataFrame:
    """One row per logged candidate: param, value, scored folds and score.

    Repeated log rows (same run and logged_at) count once; a fold logged more
    than once contributes its mean; NULL accuracies (failed fits) are skipped;
    a candidate with no accuracy has a NULL score."""
    distinct_rows = trials.dropDuplicates(["run_id", "logged_at"])
    per_fold = (distinct_rows.groupBy(*CANDIDATE_KEYS, "param", "value", "fold")
                             .agg(F.avg("accuracy").alias("fold_acc"),
                                  F.count_if(F.col("accuracy").isNull()).alias("fold_failed")))
    return (per_fold.groupBy(*CANDIDATE_KEYS)
                    .agg(F.first("param").alias("param"), F.first("value").alias("value"),
                         F.count("fold_acc").alias("folds"), F.sum("fold_failed").alias("failed"), F.avg("fold_acc").alias("score")))


def _last_best(learner: Column, stage: Column) -> Column:
    cond = F.lit(False)
    for name, st in LAST_BEST_STAGES:
        cond = cond | ((learner == name) & (stage == st))
    return cond


def _is_last_stage(learner: Column, stage: Column) -> Column:
    cond = F.lit(False)
    for name, st in LAST_STAGE_OF.items():
        cond = cond | ((learner == name) & (stage == st))
    return cond


def ranked_candidates(scores: DataFrame) -> DataFrame:
    """Add ``rank`` within each stage: score (rounded to 12 decimals) descending,
    then candidate ascending, or descending where the last best wins."""
    rounded = F.round("score", 12)
    last = _last_best(F.col("learner"), F.col("stage"))
    tie = F.when(last, -F.col("candidate")).otherwise(F.col("candidate"))
    w = Window.partitionBy(*STAGE_KEYS).orderBy(F.desc_nulls_last(rounded), tie)
    return scores.withColumn("rank", F.when(F.col("score").isNotNull(),
                                            F.row_number().over(w)).cast("int"))


def stage_choices(scores: DataFrame) -> DataFrame:
    ranked = ranked_candidates(scores)
    per_stage = ranked.groupBy(*STAGE_KEYS).agg(
        F.first("param").alias("param"),
        F.max(F.when(F.col("rank") == 1, F.col("candidate"))).alias("win_candidate"),
        F.max(F.when(F.col("rank") == 1, F.col("value"))).alias("win_value"),
        F.max("score").alias("best_score"),
        F.count("score").alias("scored"))
    prev = per_stage.select("run_id", "learner", (F.col("stage") + 1).alias("stage"),
                            F.col("best_score").alias("prev_best"))
    joined = per_stage.join(prev, STAGE_KEYS, "left")
    adopt = F.when(~_is_last_stage(F.col("learner"), F.col("stage")), F.lit(True)).otherwise(
        F.col("prev_best").isNull()
        | (F.round("best_score", 12) > F.round("prev_best", 12)))
    adopt = F.coalesce(adopt, F.lit(False)) & F.col("win_candidate").isNotNull()
    return joined.select(
        *STAGE_KEYS, "param",
        F.when(adopt, F.col("win_candidate")).cast("int").alias("chosen_candidate"),
        F.when(adopt, F.col("win_value")).alias("chosen_value"),
        "best_score", F.col("scored").cast("bigint").alias("scored"))


def stepwise_choice_from_trials(spark: SparkSession, root: str) -> DataFrame:
    return stage_choices(candidate_scores(read_parquet_table(spark, root, TRIALS)))


def trial_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every logged candidate with its scored folds, failed fits, score and rank within
    its stage. Equal scores share a rank; a candidate without a score has none."""
    scores = candidate_scores(read_parquet_table(spark, root, TRIALS))
    place = F.rank().over(Window.partitionBy(*STAGE_KEYS).orderBy(F.desc_nulls_last(F.round("score", 12))))
    return scores.select(*CANDIDATE_KEYS, "param", "value", "folds", "failed", "score",
                         F.when(F.col("score").isNotNull(), place).cast("int").alias("rank"))
