"""Reference SQL (DuckDB dialect) for the comparison queries."""

from itertools import combinations

from tidemark.plans.cleaning_sql import (CLEANED_TRAIN_CTE, CURRENT_SCORE_CTE, CURRENT_TRAIN_CTE, DECK_FROM_LETTER_EXPR,
                                         DECK_LETTER_EXPR, RAW_TITLE_EXPR, TITLE_FROM_RAW_EXPR)

ATTRIBUTES = ["pclass", "sex_male", "embarked", "deck", "age_band", "title", "has_parch"]


def _information(level: str) -> str:
    """Subquery with the levels and the information of one expression about survival."""
    return f"""(SELECT count(DISTINCT x) AS levels, sum(xy / n * ln(xy * n / (nx * ny))) AS info FROM (
      SELECT DISTINCT {level} AS x, survived, count(*) OVER (PARTITION BY {level}, survived)::DOUBLE AS xy,
             count(*) OVER (PARTITION BY {level}) AS nx, count(*) OVER (PARTITION BY survived) AS ny,
             count(*) OVER () AS n FROM rows))"""


ATTRIBUTE_PAIR_INFORMATION_SQL = (
    f"WITH {CURRENT_TRAIN_CTE}, {CLEANED_TRAIN_CTE}, rows AS (SELECT *, coalesce(parch >= 1, false) AS has_parch FROM cleaned)\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS attribute_a, '{b}' AS attribute_b, p.levels, a.info AS info_a, b.info AS info_b, p.info AS info_pair,
       p.info - greatest(a.info, b.info) AS gain
FROM {_information(f"row({a}, 0)")} a, {_information(f"row({b}, 0)")} b, {_information(f"row({a}, {b})")} p"""
        for a, b in combinations(ATTRIBUTES, 2)))


def _drift(name: str, number: bool) -> str:
    value = f"CASE WHEN isnan({name}::DOUBLE) THEN NULL ELSE {name}::DOUBLE END" if number else f"{name}::VARCHAR"
    below = "x.v <= y.v" if number else "x.v = y.v"
    apart = f"abs((SELECT avg(({below})::INT) FROM t x WHERE v IS NOT NULL) - (SELECT avg(({below})::INT) FROM s x WHERE v IS NOT NULL))"
    return f"""SELECT * FROM (WITH t AS (SELECT {value} AS v FROM lt), s AS (SELECT {value} AS v FROM ls)
SELECT '{name}' AS column_name, (SELECT avg((v IS NULL)::INT) FROM t) AS train_missing,
       (SELECT avg((v IS NULL)::INT) FROM s) AS score_missing, {"max(d)" if number else "sum(d) / 2"} AS distance
FROM (SELECT {apart} AS d FROM (SELECT v FROM t UNION SELECT v FROM s) y WHERE v IS NOT NULL))"""


def _derived(table: str) -> str:
    return f"""(SELECT *, {DECK_FROM_LETTER_EXPR} AS deck, {TITLE_FROM_RAW_EXPR} AS title
  FROM (SELECT *, {DECK_LETTER_EXPR} AS deck_letter, {RAW_TITLE_EXPR} AS raw_title FROM {table}))"""


SCORING_DRIFT_REPORT_SQL = (f"WITH {CURRENT_TRAIN_CTE}, {CURRENT_SCORE_CTE}, lt AS {_derived('cur')}, ls AS {_derived('cur_s')}\n"
                            + "\nUNION ALL\n".join([*(_drift(c, False) for c in ("pclass", "sex", "embarked", "deck", "title")),
                                                    *(_drift(c, True) for c in ("age", "fare", "sibsp", "parch"))]))
