"""Feature, selection and split queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows, duck_connection
from tidemark.plans import features as Fe
from tidemark.plans import learners as L
from tidemark.plans import features_sql as FS
from tidemark.plans import splits as Sp
from tidemark.plans import splits_sql as SS

CASES = {
    "one_hot_class_port_deck": (Fe.one_hot_class_port_deck, FS.ONE_HOT_CLASS_PORT_DECK_SQL),
    "title_band_indicators": (Fe.title_band_indicators, FS.TITLE_BAND_INDICATORS_SQL),
    "gender_cross_indicators": (Fe.gender_cross_indicators, FS.GENDER_CROSS_INDICATORS_SQL),
    "self_zscore_age_fare": (Fe.self_zscore_age_fare, FS.SELF_ZSCORE_AGE_FARE_SQL),
    "transferred_zscore_scoring": (Fe.transferred_zscore_scoring, FS.TRANSFERRED_ZSCORE_SCORING_SQL),
    "imputed_moments": (Fe.imputed_moments, FS.IMPUTED_MOMENTS_SQL),
    "assemble_base_features": (Fe.assemble_base_features, FS.ASSEMBLE_BASE_FEATURES_SQL),
    "assemble_crossed_features": (Fe.assemble_crossed_features, FS.ASSEMBLE_CROSSED_FEATURES_SQL),
    "align_scoring_columns": (Fe.align_scoring_columns, FS.ALIGN_SCORING_COLUMNS_SQL),
    "anova_f_scores": (Fe.anova_f_scores, FS.ANOVA_F_SCORES_SQL),
    "holdout_split": (Sp.holdout_split, SS.HOLDOUT_SPLIT_SQL),
    "shuffled_stratified_folds": (Sp.shuffled_stratified_folds, SS.SHUFFLED_STRATIFIED_FOLDS_SQL),
    "ordered_stratified_folds": (Sp.ordered_stratified_folds, SS.ORDERED_STRATIFIED_FOLDS_SQL),
    "gaussian_naive_bayes_fit": (L.gaussian_naive_bayes_fit, FS.GAUSSIAN_NAIVE_BAYES_FIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{folder} tables not present")
    query, sql = CASES[name]
    con = duck_connection(root, ["manifest_train", "manifest_score"])
    assert_same_rows(query(spark, root), con.execute(sql).df(), rel=1e-7)


def test_top_k_keeps_k_in_original_order(spark, small_root):
    rows = Fe.top_k_anova_features(spark, small_root, k=22).orderBy("position").collect()
    assert len(rows) == 22
    assert sorted(r["rank"] for r in rows) == list(range(1, 23))


def test_splits_ignore_partitioning(spark, small_root):
    from tidemark.operators.splits import holdout, stratified_folds
    ids = Sp.current_train(spark, small_root).select("passenger_id", "survived")
    def split(df, seed=7132016):
        return {r["passenger_id"]: r["in_holdout"]
                for r in holdout(df, "passenger_id", seed=seed).collect()}
    a = split(ids)
    b = split(ids.repartition(7))
    assert a == b
    other = split(ids, seed=1)
    assert other != a and sum(other.values()) == sum(a.values())
    folds = stratified_folds(ids.repartition(3), "passenger_id", "survived", 10, seed=5)
    sizes = folds.groupBy("survived", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["survived"] == label]
        assert len(counts) == 10 and max(counts) - min(counts) <= 1
