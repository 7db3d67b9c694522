"""Vote and trial queries against reference SQL, and the vote export round trip."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows, duck_connection
from tidemark.plans import trials as Tr
from tidemark.plans import trials_sql as TS
from tidemark.plans import votes as V
from tidemark.plans import votes_sql as VS

CASES = {
    "join_base_votes": (V.join_base_votes, VS.JOIN_BASE_VOTES_SQL),
    "base_vote_correlations": (V.base_vote_correlations, VS.BASE_VOTE_CORRELATIONS_SQL),
    "base_vote_holdout_accuracy": (V.base_vote_holdout_accuracy, VS.BASE_VOTE_HOLDOUT_ACCURACY_SQL),
    "zip_votes_by_rank": (V.zip_votes_by_rank, VS.ZIP_VOTES_BY_RANK_SQL),
    "trial_leaderboard": (Tr.trial_leaderboard, TS.TRIAL_LEADERBOARD_SQL),
    "stepwise_choice_from_trials": (Tr.stepwise_choice_from_trials, TS.STEPWISE_CHOICE_FROM_TRIALS_SQL),
}
TABLES = ["manifest_train", "model_votes", "tuning_trials"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{folder} tables not present")
    query, sql = CASES[name]
    con = duck_connection(root, TABLES)
    assert_same_rows(query(spark, root), con.execute(sql).df(), rel=1e-7)


def test_correlation_laws(spark, small_root):
    rows = {(r["model_a"], r["model_b"]): r["corr"] for r in V.base_vote_correlations(spark, small_root).collect()}
    assert len(rows) == 25
    for (a, b), c in rows.items():
        assert c == rows[(b, a)]
        if a == b and c is not None:
            assert c == 1.0


def test_vote_export_round_trip(spark, small_root, tmp_path):
    back = V.export_vote_files(spark, small_root, out_dir=str(tmp_path / "votes"))
    latest = V.load_latest_votes(spark, small_root).select(
        "passenger_id", "model", "split", "prediction")
    assert back.exceptAll(latest.withColumn("prediction", latest["prediction"].cast("int"))).count() == 0
    assert back.count() == latest.count()
    header = open(next((tmp_path / "votes" / "rf_holdout").glob("part-*.csv"))).readline().strip()
    assert header == "passenger_id,rf_pred"
