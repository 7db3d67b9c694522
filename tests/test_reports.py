"""Report queries: exact ones against reference SQL, sketches against their error bounds."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows, duck_connection
from tidemark.plans import reports as R
from tidemark.plans import reports_sql as RS
from tidemark.plans import cleaning_sql as CS

CASES = {
    "completeness_profile": (R.completeness_profile, RS.COMPLETENESS_PROFILE_SQL),
    "numeric_summary": (R.numeric_summary, RS.NUMERIC_SUMMARY_SQL),
    "categorical_value_counts": (R.categorical_value_counts, RS.CATEGORICAL_VALUE_COUNTS_SQL),
    "approx_top_tickets": (R.approx_top_tickets, RS.APPROX_TOP_TICKETS_SQL),
    "survival_rate_by_title": (R.survival_rate_by_title, RS.SURVIVAL_RATE_BY_TITLE_SQL),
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


def test_quantile_sketch_rank_bound(spark, small_root):
    con = duck_connection(small_root, ["manifest_train"])
    for row in R.approx_numeric_quantiles(spark, small_root).collect():
        c, q, n, value = row["column_name"], row["q"], row["n"], row["value"]
        below, at = con.execute(
            f"SELECT count(*) FILTER (WHERE {c} < {value}), count(*) FILTER (WHERE {c} <= {value}) "
            f"FROM manifest_train WHERE {c} IS NOT NULL AND NOT isnan({c})").fetchall()[0]
        assert n == con.execute(f"SELECT count(*) FROM manifest_train WHERE {c} IS NOT NULL "
                                f"AND NOT isnan({c})").fetchall()[0][0]
        target = q * n
        assert below - 0.01 * n <= target <= at + 0.01 * n


def test_distinct_estimates_within_five_percent(spark, small_root):
    con = duck_connection(small_root, ["manifest_train"])
    exact = con.execute(f"WITH {CS.CURRENT_TRAIN_CTE} SELECT count(DISTINCT {CS.MATCH_KEY_EXPR}), "
                        "count(DISTINCT ticket) FROM cur").fetchall()[0]
    got = {r["measure"]: r["estimate"] for r in R.approx_distinct_match_keys(spark, small_root).collect()}
    assert abs(got["match_key"] - exact[0]) <= 0.05 * exact[0]
    assert abs(got["ticket"] - exact[1]) <= 0.05 * exact[1]


def test_group_median_rank_bound(spark, small_root):
    con = duck_connection(small_root, ["manifest_train"])
    for row in R.approx_group_median_age(spark, small_root).collect():
        sex = "male" if row["sex_male"] else "female"
        ages = [a for (a,) in con.execute(
            f"WITH {CS.CURRENT_TRAIN_CTE} SELECT age FROM cur WHERE sex = '{sex}' AND "
            f"pclass = {row['pclass']} AND age IS NOT NULL AND NOT isnan(age)").fetchall()]
        assert row["n"] == len(ages)
        below = sum(a < row["median_age"] for a in ages)
        at = sum(a <= row["median_age"] for a in ages)
        slack = max(1, 0.01 * len(ages))
        assert below - slack <= len(ages) / 2 <= at + slack
        assert row["median_age"] in ages


def test_validation_flags_known_dirt(spark, small_root):
    rules = {r["rule"] for r in R.validate_manifest_rows(spark, small_root).select("rule").collect()}
    assert {"sex_domain", "pclass_domain"} <= rules


def test_validation_matches_pandas_rules(spark, small_root):
    import pandas as pd
    raw = pd.read_parquet(os.path.join(small_root, "manifest_train.parquet"))
    got = R.validate_manifest_rows(spark, small_root).toPandas()
    sex_bad = (~raw["sex"].isin(["male", "female"])).sum()
    pclass_bad = (~raw["pclass"].isin([1, 2, 3])).sum()
    port_bad = (raw["embarked"].notna() & ~raw["embarked"].isin(["S", "C", "Q"])).sum()
    counts = got["rule"].value_counts()
    assert counts.get("sex_domain", 0) == sex_bad
    assert counts.get("pclass_domain", 0) == pclass_bad
    assert counts.get("port_domain", 0) == port_bad
