"""Stacking: a boosted meta-learner over the five base models' hard holdout labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.models.pattern_boosting import accuracy_without, counted_patterns, fit_boosting, pattern_scorer
from tidemark.operators.profiling import correlations
from tidemark.operators.splits import stratified_folds
from tidemark.plans import features as Fe
from tidemark.plans import manifest as M
from tidemark.plans import trees as Tr
from tidemark.plans.cleaning import current_train
from tidemark.plans.jobs import LEARNERS, run_base_job
from tidemark.plans.learners import MODEL_SEED
from tidemark.plans.votes import load_latest_votes, side_by_side
from tidemark.session import work_path
from tidemark.sources.tables import materialize, write_table
from tidemark.tuning.parallel import parallel_map
from tidemark.tuning import stepwise as S

META_FOLDS = 5
VOTE_COLUMNS = [f"{m}_pred" for m in LEARNERS]
META_BASE = {**Tr.BOOSTING_BASE}


def meta_rows(wide: DataFrame) -> DataFrame:
    """Meta-features in stacking order (rf, gboost, svm, nb, logit); NULL votes become 0."""
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in VOTE_COLUMNS])
    return wide.withColumn("features", feats)


def labelled_votes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Holdout votes with current labels, and scoring votes; all five models present."""
    wide = meta_rows(side_by_side(load_latest_votes(spark, root)))
    labels = current_train(spark, root).select(M.KEY, F.col("survived").cast("double").alias("label"))
    holdout = wide.where(F.col("split") == "holdout").join(labels, M.KEY, "inner") \
        .where(F.col("label").isNotNull())
    scoring = wide.where(F.col("split") == "scoring")
    return holdout, scoring


def meta_search(holdout: DataFrame, stages=S.BOOSTING_STAGES, base=META_BASE):
    folded = stratified_folds(holdout, M.KEY, "label", META_FOLDS)
    folded = materialize(folded, work_path(holdout.sparkSession, "meta_folds", fresh=True))
    return S.stepwise(stages, base, pattern_scorer(folded, MODEL_SEED))


def meta_learner_stepwise_search(spark: SparkSession, root: str) -> DataFrame:
    holdout, _ = labelled_votes(spark, root)
    holdout = materialize(holdout, work_path(spark, "meta_rows", fresh=True))
    _, trials = meta_search(holdout)
    return Tr.trials_frame(spark, trials)


def stack_without_each_model(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the stack with all five models and without each of them.

    The votes take at most 32 patterns. They are counted once, and a model is left out
    by adding up the counts over its votes."""
    holdout, _ = labelled_votes(spark, root)
    folded = materialize(stratified_folds(holdout, M.KEY, "label", META_FOLDS), work_path(spark, "meta_folds", fresh=True))
    found = counted_patterns(folded)
    bins, counts = found.bins, found.counts
    scores = [accuracy_without(bins, counts, i, META_BASE, MODEL_SEED) for i in (None, *range(len(LEARNERS)))]
    n = int(counts.sum())
    return spark.createDataFrame([(m, n, a, a - scores[0]) for m, a in zip(("none", *LEARNERS), scores)],
                                 "left_out string, n long, accuracy double, change double")


def stack_given_votes(spark: SparkSession, root: str) -> DataFrame:
    """Boosted meta-learner (default parameters) fitted on holdout votes and
    applied to scoring votes; the submission is written keyed by passenger_id."""
    holdout, scoring = labelled_votes(spark, root)
    model = fit_boosting(holdout, META_BASE, MODEL_SEED)
    sub = model.transform(scoring).select(M.KEY, F.col("prediction").cast("int").alias("survived"))
    out = work_path(spark, "stacked_submission", fresh=True)
    write_table(sub, out)
    return spark.read.schema("passenger_id BIGINT, survived INT").option("header", True).csv(out)


def stacked_survival_submission(spark: SparkSession, root: str, out_dir: str | None = None,
                                parallelism: int = 2) -> DataFrame:
    """End to end: clean, run the five base jobs on one shared hold-out split,
    report their holdout-label correlations, tune and fit the meta-learner on
    the holdout labels only, and write the submission (passenger_id, survived)."""
    out_dir = out_dir or work_path(spark, "stacked_survival", fresh=True)
    tables = Fe.cleaned_tables(spark, root, with_scoring=True)

    def base(learner: str) -> DataFrame:
        return run_base_job(spark, root, learner, os.path.join(out_dir, learner), tables)

    preds = dict(zip(LEARNERS, parallel_map(base, LEARNERS, parallelism)))
    long = None
    for name, frame in preds.items():
        part = frame.withColumn("model", F.lit(name))
        long = part if long is None else long.unionByName(part)
    wide = meta_rows(side_by_side(long))
    materialize(correlations(wide.where(F.col("split") == "holdout"), VOTE_COLUMNS),
                os.path.join(out_dir, "correlations"))
    labels = tables[0].select(M.KEY, F.col("survived").cast("double").alias("label"))
    holdout = wide.where(F.col("split") == "holdout").join(labels, M.KEY, "inner")
    holdout = materialize(holdout, os.path.join(out_dir, "meta_rows"))
    params, trials = meta_search(holdout)
    Tr.trials_frame(spark, trials).write.mode("errorifexists").parquet(os.path.join(out_dir, "meta_trials"))
    model = fit_boosting(holdout, params, MODEL_SEED)
    scoring = wide.where(F.col("split") == "scoring")
    sub = model.transform(scoring).select(M.KEY, F.col("prediction").cast("int").alias("survived"))
    write_table(sub, os.path.join(out_dir, "submission"))
    return spark.read.schema("passenger_id BIGINT, survived INT").option("header", True) \
        .csv(os.path.join(out_dir, "submission"))
