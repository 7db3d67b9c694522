"""Comparison, family, history and work-list queries against reference SQL and on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_connection
from tidemark.plans import comparison, comparison_sql, families, families_sql, history, history_sql, votes, votes_sql

CASES = {
    "attribute_pair_information": (comparison.attribute_pair_information, comparison_sql.ATTRIBUTE_PAIR_INFORMATION_SQL),
    "scoring_drift_report": (comparison.scoring_drift_report, comparison_sql.SCORING_DRIFT_REPORT_SQL),
    "spouse_sibling_split": (families.spouse_sibling_split, families_sql.SPOUSE_SIBLING_SPLIT_SQL),
    "manifest_version_history": (history.manifest_version_history, history_sql.MANIFEST_VERSION_HISTORY_SQL),
    "vote_rescore_worklist": (votes.vote_rescore_worklist, votes_sql.VOTE_RESCORE_WORKLIST_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{folder} tables not present")
    query, sql = CASES[name]
    con = duck_connection(root, ["manifest_train", "manifest_score", "model_votes"])
    assert_same_rows(query(spark, root), con.execute(sql).df(), rel=1e-7)


def manifest(spark, rows: list[dict], labelled: bool = True):
    day = dt.datetime(2026, 3, 1)
    base = {"pclass": 3, "name": "Doe, Mr. A", "sex": "male", "age": None, "sibsp": 1, "parch": 0, "ticket": "T", "fare": 1.0, "cabin": None, "embarked": "S",
            "survived": 0, "recorded_at": day, "loaded_at": day}
    kinds = ("pclass int, name string, sex string, age double, sibsp int, parch int, ticket string, fare double, cabin string, embarked string, survived int, "
             "recorded_at timestamp, loaded_at timestamp")
    df = spark.createDataFrame([tuple({**base, **r}[c] for c in ["passenger_id", *base]) for r in rows], "passenger_id long, " + kinds)
    return df if labelled else df.drop("survived")


def test_only_unambiguous_couples_are_spouses(spark, tmp_path):
    wife = lambda i, **k: {"passenger_id": i, "name": "Roe, Mrs. Al (Bo Poe)", "sex": "female", **k}
    man = lambda i, **k: {"passenger_id": i, "name": "Roe, Mr. Al", **k}
    train = [wife(1), man(2), man(2), wife(3, ticket="U"), man(4, ticket="U"), wife(6, ticket="V"), man(7, ticket="V", sibsp=0), wife(8, ticket="W")]
    score = [man(5, ticket="U"), man(9, ticket="W", sibsp=2)]
    manifest(spark, train).write.parquet(str(tmp_path / "manifest_train.parquet"))
    manifest(spark, score, labelled=False).write.parquet(str(tmp_path / "manifest_score.parquet"))
    got = {r.passenger_id: (r.source, r.spouse_id, r.spouses, r.siblings) for r in families.spouse_sibling_split(spark, str(tmp_path)).collect()}
    # Two husbands could belong to passenger 3, so neither does; couples may be split over both tables.
    assert got == {1: ("train", 2, 1, 0), 2: ("train", 1, 1, 0), 3: ("train", None, 0, 1), 4: ("train", None, 0, 1), 5: ("score", None, 0, 1),
                   6: ("train", None, 0, 1), 7: ("train", None, 0, 0), 8: ("train", 9, 1, 0), 9: ("score", 8, 1, 1)}


def test_past_states_can_be_rebuilt(spark):
    at = [dt.datetime(2026, 3, d) for d in (1, 5, 9)]
    rows = [{"passenger_id": 1, "recorded_at": at[0], "age": math.nan}, {"passenger_id": 1, "recorded_at": at[1], "name": "Doe,  Mr. A"},
            {"passenger_id": 1, "recorded_at": at[1], "name": "Doe,  Mr. A"}, {"passenger_id": 1, "recorded_at": at[2], "name": "Doe,  Mr. A", "age": 4.0, "survived": 1},
            {"passenger_id": 2, "recorded_at": at[1]}]
    table = history.version_history(manifest(spark, rows)).cache()
    got = sorted((r.passenger_id, r.version, r.valid_from, r.valid_to, r.changed) for r in table.collect())
    assert got == [(1, 1, at[0], at[1], []), (1, 2, at[1], at[2], ["name"]), (1, 3, at[2], None, ["age", "survived"]), (2, 1, at[1], None, [])]
    then = F.lit(dt.datetime(2026, 3, 6))
    state = table.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    assert sorted((r.passenger_id, r.version) for r in state.collect()) == [(1, 2), (2, 1)]


def test_information_of_pairs(spark):
    # The label is the exclusive or of two attributes: each alone says nothing, both say all.
    rows = spark.createDataFrame([(a, b, None, int(a != b)) for a in "xy" for b in "xy"] * 3, "a string, b string, c string, y int")
    got = {(r.attribute_a, r.attribute_b): r for r in comparison.pair_information(rows, ["a", "b", "c"], "y").collect()}
    assert abs(got["a", "b"].info_pair - math.log(2)) < 1e-12 and got["a", "b"].gain == got["a", "b"].info_pair and got["a", "b"].levels == 4
    assert max(got["a", "c"].info_pair, got["b", "c"].info_pair) < 1e-12


def test_drift_is_symmetric_and_zero_for_equal_tables(spark):
    a = manifest(spark, [{"passenger_id": i, "age": [None, 1.5, 1.7, 30.0][i % 4], "sex": ["male", None][i % 2]} for i in range(8)])
    b = manifest(spark, [{"passenger_id": i, "age": 1.6, "fare": math.nan} for i in range(3)])
    ab, ba, aa = ({r.column_name: r for r in comparison.table_drift(x, y).collect()} for x, y in ((a, b), (b, a), (a, a)))
    assert all(ab[c].distance == ba[c].distance and aa[c].distance in (0, None) for c in ab) and len(ab) == 9
    assert abs(ab["age"].distance - 2 / 3) < 1e-12 and ab["age"].train_missing == 0.25 and ab["fare"].distance is None and ab["fare"].score_missing == 1
