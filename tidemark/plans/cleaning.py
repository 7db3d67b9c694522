"""Cleaning queries over the labelled and scoring manifests.

Each function takes ``(spark, root)``, where ``root`` is the folder holding the
manifest tables, and returns a DataFrame. They share the recipe in
``tidemark.plans.manifest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.operators.fitted import GroupMeanImputer, RareLevelGrouper
from tidemark.operators.groups import group_count, peer_count
from tidemark.operators.ordinal import add_ordinal
from tidemark.plans import manifest as M
from tidemark.session import work_path
from tidemark.sources.tables import materialize
from tidemark.streaming.snapshots import SnapshotTable

TRAIN = "manifest_train"
SCORE = "manifest_score"


def current_train(spark: SparkSession, root: str) -> DataFrame:
    return M.load_current(spark, root, TRAIN)


def current_score(spark: SparkSession, root: str) -> DataFrame:
    return M.load_current(spark, root, SCORE)


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Commit ``df`` as the new version of the work table ``name`` (readers of
    the table see it from now on) and return it as stored."""
    table = SnapshotTable(spark, work_path(spark, "tables", name))
    table.commit(df, table.next_version())
    return table.read()


def current_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Latest record per passenger, committed as the new version of the
    current table and returned from there."""
    return publish(spark, current_train(spark, root), "current_manifest")


def preview_first_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n current records with the smallest passenger_id (a top-n, no full sort)."""
    return current_train(spark, root).orderBy(M.KEY).limit(n)


def recode_passenger_flags(spark: SparkSession, root: str) -> DataFrame:
    df = M.with_flags(current_train(spark, root))
    return df.select(M.KEY, "sex_male", "cabin_known", "has_parch")


def _imputed(df: DataFrame) -> DataFrame:
    df = df.withColumn("sex_male", T.sex_is_male("sex"))
    age = GroupMeanImputer(inputCol="age", outputCol="age", groupCols=["sex_male", "pclass"],
                           filledCol="age_filled").fit(df)
    fare = GroupMeanImputer(inputCol="fare", outputCol="fare", groupCols=["pclass"],
                            filledCol="fare_filled").fit(df)
    return fare.transform(age.transform(df))


def impute_age_fare_by_group(spark: SparkSession, root: str) -> DataFrame:
    return _imputed(current_train(spark, root)).select(
        M.KEY, "age", "fare", "age_filled", "fare_filled")


def deck_group_from_cabin(spark: SparkSession, root: str) -> DataFrame:
    letter = T.deck_letter("cabin")
    return current_train(spark, root).select(
        M.KEY, letter.alias("deck_letter"), T.deck_group(letter).alias("deck"))


def age_band(spark: SparkSession, root: str) -> DataFrame:
    df = _imputed(current_train(spark, root))
    return df.select(M.KEY, "age", T.cut("age").alias("age_band"))


def survival_rate_by_sex_class_band(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate by sex, class and age band once missing ages are imputed
    by sex-and-class means. Sex is grouped as spelled; NULL parts form their own groups."""
    df = _imputed(current_train(spark, root)).withColumn("age_band", T.cut("age"))
    return (df.groupBy("sex", "pclass", "age_band")
              .agg(F.count(F.lit(1)).alias("passengers"),
                   F.avg("survived").alias("survival_rate")))


def _titles(df: DataFrame) -> DataFrame:
    raw = T.raw_title("name")
    return df.withColumns({"raw_title": raw, "title": T.normalize_title(raw)})


def normalized_title(spark: SparkSession, root: str) -> DataFrame:
    return _titles(current_train(spark, root)).select(M.KEY, "raw_title", "title")


def title_group_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of current records sharing each row's normalised title (NULL title: NULL)."""
    df = group_count(_titles(current_train(spark, root)), "title", "title_count")
    return df.select(M.KEY, "title", "title_count")


def title_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of normalised titles before rare ones are collapsed, largest first."""
    df = _titles(current_train(spark, root)).where(F.col("title").isNotNull())
    counts = df.groupBy("title").agg(F.count(F.lit(1)).alias("count"))
    ranked = add_ordinal(counts, [F.desc("count"), F.asc("title")], lead=-F.col("count"),
                         out_col="rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def collapse_rare_titles(spark: SparkSession, root: str) -> DataFrame:
    df = _titles(current_train(spark, root))
    model = RareLevelGrouper(inputCol="title", outputCol="title", minCount=5).fit(df)
    return model.transform(df).select(M.KEY, "title")


def name_match_key(spark: SparkSession, root: str) -> DataFrame:
    return current_train(spark, root).select(M.KEY, T.match_key("name").alias("match_key"))


def spouse_peer_count(spark: SparkSession, root: str) -> DataFrame:
    df = current_train(spark, root).select(M.KEY, T.match_key("name").alias("match_key"))
    return peer_count(df, "match_key").select(M.KEY, "match_key", "peer_count")


def peer_count_with_scoring(spark: SparkSession, root: str) -> DataFrame:
    train = current_train(spark, root).select(T.match_key("name").alias("match_key"))
    score = current_score(spark, root).select(M.KEY, T.match_key("name").alias("match_key"))
    pool = train.unionByName(score.select("match_key"))
    return peer_count(score, "match_key", pool=pool).select(M.KEY, "match_key", "peer_count")


def clean_training_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned labelled table, written to the work folder and read back."""
    train = materialize(current_train(spark, root), work_path(spark, "current_train", fresh=True))
    _, cleaned = M.clean_training(train)
    return publish(spark, cleaned, "cleaned_manifest")


def prepare_scoring_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Scoring records cleaned with what was learned from labelled records only."""
    train = materialize(current_train(spark, root), work_path(spark, "current_train", fresh=True))
    score = current_score(spark, root)
    model = M.cleaning_pipeline().fit(train)
    prepared = M.prepare_scoring(score, train, model)
    return publish(spark, prepared, "prepared_scoring_manifest")
