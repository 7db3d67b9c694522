"""The passenger-manifest cleaning recipe.

Raw manifest rows carry record versions and dirt. The recipe keeps each
passenger's current record, recodes sex, imputes age and fare by group means,
derives deck group, age band, normalised and collapsed title, the spouse match
key and the peer count. Everything learned (group means, title vocabulary) is
learned from labelled records only and then applied to scoring records, so
both tables get the same columns the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.operators.fitted import GroupMeanImputer, RareLevelGrouper
from tidemark.operators.groups import peer_count
from tidemark.operators.records import latest_per_key
from tidemark.sources.tables import read_parquet_table

KEY = "passenger_id"
VERSION = "recorded_at"

CLEANED_COLUMNS = ["passenger_id", "survived", "pclass", "sex_male", "age", "fare", "sibsp",
                   "parch", "embarked", "deck", "age_band", "title", "match_key", "peer_count"]
SCORING_COLUMNS = [c for c in CLEANED_COLUMNS if c != "survived"]


def current_records(df: DataFrame) -> DataFrame:
    """Each passenger's latest record version (greatest recorded_at)."""
    return latest_per_key(df, [KEY], VERSION)


def load_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    return current_records(read_parquet_table(spark, root, name))


def with_flags(df: DataFrame) -> DataFrame:
    """sex_male (exact 'male'/'female'), cabin_known and has_parch."""
    return df.withColumns({
        "sex_male": T.sex_is_male("sex"),
        "cabin_known": T.is_present("cabin"),
        "has_parch": T.at_least("parch", 1),
    })


class PassengerDerivations(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Row-local derived columns: sex_male, flags, deck, titles and match key."""

    def _transform(self, df: DataFrame) -> DataFrame:
        letter = T.deck_letter("cabin")
        # Titles are derived step by step, so that each pattern is matched once a row.
        titled = df.withColumn("raw_title", T.raw_title("name")).withColumn("title_norm", T.repair_title("raw_title"))
        return titled.withColumns({
            "sex_male": T.sex_is_male("sex"),
            "cabin_known": T.is_present("cabin"),
            "has_parch": T.at_least("parch", 1),
            "deck_letter": letter,
            "deck": T.deck_group(letter),
            "title_norm": T.recode("title_norm", T.TITLE_SYNONYMS),
            "match_key": T.match_key("name"),
        })


class AgeBander(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Right-closed labelled bins of a numeric column."""

    inputCol = Param(Params._dummy(), "inputCol", "numeric column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "band column", TypeConverters.toString)
    edges = Param(Params._dummy(), "edges", "bin edges", TypeConverters.toListFloat)
    labels = Param(Params._dummy(), "labels", "bin labels", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCol="age", outputCol="age_band", edges=T.AGE_EDGES,
                 labels=T.AGE_LABELS):
        super().__init__()
        self._setDefault(inputCol="age", outputCol="age_band", edges=list(T.AGE_EDGES),
                         labels=list(T.AGE_LABELS))
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol),
                             T.cut(self.getOrDefault(self.inputCol),
                                   self.getOrDefault(self.edges), self.getOrDefault(self.labels)))


def cleaning_pipeline(age_edges=T.AGE_EDGES, min_title_count: int = 5) -> Pipeline:
    """Derivations, age and fare imputation, age band, rare-title collapse."""
    return Pipeline(stages=[
        PassengerDerivations(),
        GroupMeanImputer(inputCol="age", outputCol="age", groupCols=["sex_male", "pclass"],
                         filledCol="age_filled"),
        GroupMeanImputer(inputCol="fare", outputCol="fare", groupCols=["pclass"],
                         filledCol="fare_filled"),
        AgeBander(inputCol="age", outputCol="age_band", edges=list(age_edges)),
        RareLevelGrouper(inputCol="title_norm", outputCol="title", minCount=min_title_count),
    ])


def fit_derived(train: DataFrame) -> PipelineModel:
    """Fit the recipe on records that ``PassengerDerivations`` has already been applied to."""
    return Pipeline(stages=cleaning_pipeline().getStages()[1:]).fit(train)


@dataclass
class CleanedManifests:
    model: PipelineModel
    train: DataFrame
    score: DataFrame | None


def clean_training(train_current: DataFrame, model: PipelineModel | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit the recipe on current labelled records and return the cleaned table."""
    model = model or cleaning_pipeline().fit(train_current)
    cleaned = peer_count(model.transform(train_current), "match_key")
    return model, cleaned.select(*CLEANED_COLUMNS)


def prepare_scoring(score_current: DataFrame, train_current: DataFrame,
                    model: PipelineModel) -> DataFrame:
    """Apply the recipe fitted on labelled records to current scoring records.

    Peers are counted over labelled and scoring records together."""
    derived = model.transform(score_current)
    key = lambda df: df.select("match_key" if "match_key" in df.columns else T.match_key("name").alias("match_key"))
    pool = key(train_current).unionByName(key(score_current))
    return peer_count(derived, "match_key", pool=pool).select(*SCORING_COLUMNS)
