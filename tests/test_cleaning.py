"""Cleaning queries against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows, duck_connection
from tidemark.plans import cleaning as C
from tidemark.plans import cleaning_sql as S

CASES = {
    "current_manifest": S.CURRENT_MANIFEST_SQL,
    "preview_first_rows": S.PREVIEW_FIRST_ROWS_SQL,
    "recode_passenger_flags": S.RECODE_PASSENGER_FLAGS_SQL,
    "impute_age_fare_by_group": S.IMPUTE_AGE_FARE_BY_GROUP_SQL,
    "deck_group_from_cabin": S.DECK_GROUP_FROM_CABIN_SQL,
    "age_band": S.AGE_BAND_SQL,
    "survival_rate_by_sex_class_band": S.SURVIVAL_RATE_BY_SEX_CLASS_BAND_SQL,
    "normalized_title": S.NORMALIZED_TITLE_SQL,
    "title_group_count": S.TITLE_GROUP_COUNT_SQL,
    "title_value_counts": S.TITLE_VALUE_COUNTS_SQL,
    "collapse_rare_titles": S.COLLAPSE_RARE_TITLES_SQL,
    "name_match_key": S.NAME_MATCH_KEY_SQL,
    "spouse_peer_count": S.SPOUSE_PEER_COUNT_SQL,
    "peer_count_with_scoring": S.PEER_COUNT_WITH_SCORING_SQL,
    "clean_training_manifest": S.CLEAN_TRAINING_MANIFEST_SQL,
    "prepare_scoring_manifest": S.PREPARE_SCORING_MANIFEST_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{folder} tables not present")
    con = duck_connection(root, ["manifest_train", "manifest_score"])
    expected = con.execute(CASES[name]).df()
    assert_same_rows(getattr(C, name)(spark, root), expected)
