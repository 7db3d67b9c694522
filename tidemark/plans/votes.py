"""Base-model votes: latest votes, side-by-side views, agreement reports and
keyed CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordinal import add_ordinal
from tidemark.operators.profiling import correlations
from tidemark.operators.records import latest_per_key
from tidemark.plans.cleaning import current_score, current_train
from tidemark.session import work_path
from tidemark.sources.tables import (materialize, read_parquet_table, read_written_table,
                                     write_table)

VOTES = "model_votes"
MODELS = ("rf", "gboost", "svm", "nb", "logit")
PRED_COLUMNS = [f"{m}_pred" for m in MODELS]


def latest_votes(votes: DataFrame) -> DataFrame:
    """Latest vote per (passenger_id, model); re-scored votes replace older ones."""
    return latest_per_key(votes, ["passenger_id", "model"], "scored_at")


def load_latest_votes(spark: SparkSession, root: str) -> DataFrame:
    return latest_votes(read_parquet_table(spark, root, VOTES))


def side_by_side(votes: DataFrame, require_all: bool = True) -> DataFrame:
    """One row per (passenger_id, split) with one prediction column per model.

    With ``require_all`` only passengers every model voted on are kept (a NULL
    prediction still counts as a vote). One grouped aggregate; no self-joins."""
    aggs = []
    for m in MODELS:
        is_m = F.col("model") == m
        aggs.append(F.max(is_m.cast("int")).alias(f"__has_{m}"))
        aggs.append(F.max(F.when(is_m, F.col("prediction"))).cast("int").alias(f"{m}_pred"))
    wide = votes.groupBy("passenger_id", "split").agg(*aggs)
    if require_all:
        for m in MODELS:
            wide = wide.where(F.col(f"__has_{m}") == 1)
    return wide.select("passenger_id", "split", *PRED_COLUMNS)


def join_base_votes(spark: SparkSession, root: str) -> DataFrame:
    return side_by_side(load_latest_votes(spark, root))


def zip_votes_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Line up the models' latest holdout votes by row position, as keyless
    prediction files are: each model's votes in scored_at order (passenger_id
    breaks ties) get positions 1, 2, ...; positions present for every model are
    kept, so the shortest list sets the length. ``same_passenger`` tells whether the
    five votes at a position are really about the same passenger."""
    votes = load_latest_votes(spark, root).where(F.col("split") == "holdout")
    ranked = add_ordinal(votes, [F.col("scored_at"), F.col("passenger_id")],
                         F.unix_micros(F.col("scored_at")), partition_cols=["model"],
                         out_col="position")
    aggs = []
    for m in MODELS:
        is_m = F.col("model") == m
        aggs += [F.max(is_m.cast("int")).alias(f"__has_{m}"),
                 F.max(F.when(is_m, F.col("prediction"))).cast("int").alias(f"{m}_pred"),
                 F.max(F.when(is_m, F.col("passenger_id"))).alias(f"__id_{m}")]
    wide = ranked.groupBy("position").agg(*aggs)
    for m in MODELS:
        wide = wide.where(F.col(f"__has_{m}") == 1)
    ids = [F.col(f"__id_{m}") for m in MODELS]
    return wide.select((F.col("position") + 1).alias("position"), *PRED_COLUMNS,
                       F.col("__id_rf").alias("rf_passenger"),
                       (F.least(*ids) == F.greatest(*ids)).alias("same_passenger"))


def vote_rescore_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Votes that must be made, or made again, before stacking, and why.

    Every model owes a vote on each passenger to score and on each labelled passenger
    that some model held out. A vote is unusable if it is missing, null, or older than
    the load of the passenger's current record."""
    votes = read_parquet_table(spark, root, VOTES).where(F.col("model").isin(*MODELS))
    latest = [F.max(F.when(F.col("model") == m, F.struct("scored_at", "prediction"))).alias(m) for m in MODELS]
    given = votes.groupBy("passenger_id", "split").agg(*latest)
    loads = lambda records, split: records.select("passenger_id", "loaded_at", F.lit(split).alias("split"))
    owed = (loads(current_score(spark, root), "scoring").join(given, ["passenger_id", "split"], "left")
            .unionByName(loads(current_train(spark, root), "holdout").join(given, ["passenger_id", "split"])))
    reason = (F.when(F.col("vote").isNull(), "missing").when(F.col("vote.prediction").isNull(), "null")
              .when(F.col("loaded_at") > F.col("vote.scored_at"), "stale"))
    return (owed.select("passenger_id", "split", "loaded_at", F.inline(F.array(*(F.struct(F.lit(m).alias("model"), F.col(m).alias("vote")) for m in MODELS))))
            .select("passenger_id", "split", "model", reason.alias("reason"), F.col("vote.scored_at").alias("scored_at"))
            .where("reason is not null"))


def base_vote_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of models' holdout votes,
    pairwise complete; the report is written to the work folder."""
    votes = load_latest_votes(spark, root).where(F.col("split") == "holdout")
    wide = side_by_side(votes, require_all=False)
    report = correlations(wide, PRED_COLUMNS).select(
        F.regexp_replace("model_a", "_pred$", "").alias("model_a"),
        F.regexp_replace("model_b", "_pred$", "").alias("model_b"), "n", "corr")
    return materialize(report, work_path(spark, "vote_correlations", fresh=True))


def base_vote_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per model: holdout votes with a prediction and a known label, correct
    ones, accuracy and the majority-class share among those rows."""
    votes = load_latest_votes(spark, root).where(F.col("split") == "holdout")
    labels = current_train(spark, root).select("passenger_id", "survived")
    scored = (votes.join(labels, "passenger_id", "inner")
                   .where(F.col("prediction").isNotNull() & F.col("survived").isNotNull()))
    per = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("survived")).alias("correct"),
        F.avg("survived").alias("__rate"))
    all_models = votes.select("model").distinct()
    out = all_models.join(per, "model", "left").fillna(0, ["n", "correct"])
    return out.select(
        "model", "n", "correct",
        F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"),
        F.when(F.col("n") > 0, F.greatest(F.col("__rate"), 1 - F.col("__rate"))).alias("majority_rate"))


def export_vote_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each model's latest votes per split as a keyed CSV folder with the
    header ``passenger_id,<model>_pred``; return what reading them all back gives."""
    base = out_dir or work_path(spark, "vote_files", fresh=True)
    votes = materialize(load_latest_votes(spark, root), os.path.join(base, "_latest"))
    splits = [r[0] for r in votes.select("split").distinct().collect()]
    parts = []
    for m in MODELS:
        for s in sorted(splits):
            path = os.path.join(base, f"{m}_{s}")
            rows = votes.where((F.col("model") == m) & (F.col("split") == s))
            write_table(rows.select("passenger_id", F.col("prediction").cast("int").alias(f"{m}_pred")),
                        path)
            back = read_written_table(spark, path, f"passenger_id BIGINT, {m}_pred INT")
            parts.append(back.select("passenger_id", F.lit(m).alias("model"), F.lit(s).alias("split"),
                                     F.col(f"{m}_pred").alias("prediction")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
