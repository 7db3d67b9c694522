"""Model features from the cleaned manifests.

Indicator families, gender crosses and z-scores become two fixed, ordered
feature lists: 28 base features (forest, boosting, naive Bayes) and 43 crossed
features (kernel SVM, logistic regression). Levels are declared here, never read
from the rows, so scoring rows always get the training columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.encoding import (assemble_array, cross_indicator_columns,
                                         indicator_columns)
from tidemark.operators.fitted import Standardizer, StandardizerModel
from tidemark.operators.selection import anova_scores, rank_scores
from tidemark.plans import manifest as M
from tidemark.plans.cleaning import current_score, current_train
from tidemark.session import work_path
from tidemark.sources.tables import materialize

# Declared indicator levels of each family.
CLASS_LEVELS = (1, 2, 3)
PORT_LEVELS = ("C", "Q", "S")
DECK_LEVELS = ("AB", "CD", "EFG")
TITLE_LEVELS = ("Dr", "Master", "Mil", "Miss", "Mr", "Mrs", "Other", "Rev")
BAND_LEVELS = ("C", "A", "S")

# The 28 base features, in model order.
BASE_FEATURES = [
    "Sex", "SibSp", "Parch", "Pclass_1", "Pclass_2", "Pclass_3",
    "Emb_C", "Emb_Q", "Emb_S", "Emb_nan", "Age_ct_C", "Age_ct_A", "Age_ct_S", "Sp_ct",
    "Age_z", "Fare_z", "Ti_Dr", "Ti_Master", "Ti_Mil", "Ti_Miss", "Ti_Mr", "Ti_Mrs",
    "Ti_Other", "Ti_Rev", "Fl_AB", "Fl_CD", "Fl_EFG", "Fl_nan",
]
# Gender crosses appended for the kernel and logistic models (F_S is not one).
CROSS_FEATURES = [
    "F_1", "F_2", "F_3", "M_1", "M_2", "M_3", "F_False", "F_True", "M_False", "M_True",
    "F_A", "F_C", "M_A", "M_C", "M_S",
]
CROSSED_FEATURES = BASE_FEATURES + CROSS_FEATURES

ONE_HOT_COLUMNS = ["Pclass_1", "Pclass_2", "Pclass_3", "Emb_C", "Emb_Q", "Emb_S", "Emb_nan",
                   "Fl_AB", "Fl_CD", "Fl_EFG", "Fl_nan"]
TITLE_BAND_COLUMNS = [f"Ti_{t}" for t in TITLE_LEVELS] + [f"Age_ct_{b}" for b in BAND_LEVELS]


def class_port_deck_indicators() -> dict[str, Column]:
    out = indicator_columns("pclass", CLASS_LEVELS, "Pclass")
    out.update(indicator_columns("embarked", PORT_LEVELS, "Emb", null_level=True))
    out.update(indicator_columns("deck", DECK_LEVELS, "Fl", null_level=True))
    return out


def title_band_indicators_cols() -> dict[str, Column]:
    out = indicator_columns("title", TITLE_LEVELS, "Ti")
    out.update(indicator_columns("age_band", BAND_LEVELS, "Age_ct"))
    return out


def gender_crosses() -> dict[str, Column]:
    g = F.when(F.col("sex_male"), F.lit("M")).when(~F.col("sex_male"), F.lit("F"))
    has_parch = F.coalesce(F.col("parch") >= 1, F.lit(False))
    parch_text = F.when(has_parch, F.lit("True")).otherwise(F.lit("False"))
    out = cross_indicator_columns(g, F.col("pclass"),
                                  [(s, c, f"{s}_{c}") for s in ("F", "M") for c in CLASS_LEVELS])
    out.update(cross_indicator_columns(g, parch_text, [(s, b, f"{s}_{b}") for s in ("F", "M")
                                                      for b in ("False", "True")]))
    out.update(cross_indicator_columns(g, F.col("age_band"),
                                       [("F", "A", "F_A"), ("F", "C", "F_C"), ("M", "A", "M_A"),
                                        ("M", "C", "M_C"), ("M", "S", "M_S")]))
    return out


def zscore_model(cleaned_train: DataFrame) -> StandardizerModel:
    """Mean and sample std of imputed age and fare over the labelled table."""
    return Standardizer(inputCols=["age", "fare"], outputCols=["Age_z", "Fare_z"]).fit(cleaned_train)


def feature_frame(cleaned: DataFrame, scaler: StandardizerModel) -> DataFrame:
    """All named feature columns on top of a cleaned (training or scoring) table."""
    cols: dict[str, Column] = {
        "Sex": F.col("sex_male").cast("int"),
        "SibSp": F.col("sibsp"),
        "Parch": F.col("parch"),
        "Sp_ct": F.col("peer_count"),
    }
    cols.update(class_port_deck_indicators())
    cols.update(title_band_indicators_cols())
    cols.update(gender_crosses())
    return scaler.transform(cleaned).withColumns(cols)


def assembled(cleaned: DataFrame, scaler: StandardizerModel, names: list[str],
              with_label: bool = True) -> DataFrame:
    """``passenger_id, features ARRAY<DOUBLE>[, label]`` in the order of ``names``."""
    frame = feature_frame(cleaned, scaler)
    out = [M.KEY, assemble_array(names).alias("features")]
    if with_label:
        out.append(F.col("survived").cast("double").alias("label"))
    return frame.select(*out)


def cleaned_tables(spark: SparkSession, root: str, with_scoring: bool = False):
    """Materialised current records and the cleaned labelled (and scoring) tables."""
    train = materialize(current_train(spark, root), work_path(spark, "current_train", fresh=True))
    model, cleaned = M.clean_training(train)
    cleaned = materialize(cleaned, work_path(spark, "cleaned_train", fresh=True))
    if not with_scoring:
        return cleaned, None
    prepared = M.prepare_scoring(current_score(spark, root), train, model)
    prepared = materialize(prepared, work_path(spark, "prepared_score", fresh=True))
    return cleaned, prepared


# --- queries -------------------------------------------------------------------

def one_hot_class_port_deck(spark: SparkSession, root: str) -> DataFrame:
    cleaned, _ = cleaned_tables(spark, root)
    return cleaned.withColumns(class_port_deck_indicators()).select(M.KEY, *ONE_HOT_COLUMNS)


def title_band_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of the collapsed title and the age band."""
    cleaned, _ = cleaned_tables(spark, root)
    return cleaned.withColumns(title_band_indicators_cols()).select(M.KEY, *TITLE_BAND_COLUMNS)


def gender_cross_indicators(spark: SparkSession, root: str) -> DataFrame:
    cleaned, _ = cleaned_tables(spark, root)
    return cleaned.withColumns(gender_crosses()).select(M.KEY, *CROSS_FEATURES)


def self_zscore_age_fare(spark: SparkSession, root: str) -> DataFrame:
    cleaned, _ = cleaned_tables(spark, root)
    return zscore_model(cleaned).transform(cleaned).select(M.KEY, "Age_z", "Fare_z")


def transferred_zscore_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scoring ages and fares scaled by the labelled table's mean and std."""
    cleaned, prepared = cleaned_tables(spark, root, with_scoring=True)
    return zscore_model(cleaned).transform(prepared).select(M.KEY, "Age_z", "Fare_z")


def imputed_moments(spark: SparkSession, root: str) -> DataFrame:
    """n, mean and sample std of imputed age and fare (one aggregate pass)."""
    cleaned, _ = cleaned_tables(spark, root)
    long = cleaned.select(F.explode(F.array(
        F.struct(F.lit("age").alias("column_name"), F.col("age").alias("v")),
        F.struct(F.lit("fare").alias("column_name"), F.col("fare").alias("v")))).alias("p"))
    return (long.groupBy(F.col("p.column_name").alias("column_name"))
                .agg(F.count("p.v").alias("n"), F.avg("p.v").alias("mean"),
                     F.stddev_samp("p.v").alias("std")))


def assemble_base_features(spark: SparkSession, root: str) -> DataFrame:
    cleaned, _ = cleaned_tables(spark, root)
    return assembled(cleaned, zscore_model(cleaned), BASE_FEATURES)


def assemble_crossed_features(spark: SparkSession, root: str) -> DataFrame:
    cleaned, _ = cleaned_tables(spark, root)
    return assembled(cleaned, zscore_model(cleaned), CROSSED_FEATURES)


def align_scoring_columns(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows with exactly the 28 training feature columns, in order."""
    cleaned, prepared = cleaned_tables(spark, root, with_scoring=True)
    return assembled(prepared, zscore_model(cleaned), BASE_FEATURES, with_label=False)


def anova_f_scores(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA F score of each of the 43 crossed features against survival."""
    rows = assemble_crossed_features(spark, root)
    return anova_scores(rows, "features", "label", CROSSED_FEATURES)


def top_k_anova_features(spark: SparkSession, root: str, k: int = 22) -> DataFrame:
    """The k crossed features with the largest F scores over all labelled records,
    in their original order, with their rank."""
    ranked = rank_scores(anova_f_scores(spark, root))
    return ranked.where(F.col("rank") <= k).select("feature", "position", "rank").orderBy("position")
