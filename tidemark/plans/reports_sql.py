"""Reference SQL (DuckDB dialect) for the exact report queries in ``tidemark.plans.reports``."""

from tidemark.plans.cleaning_sql import CLEANED_TRAIN_CTE, CURRENT_TRAIN_CTE

# Column order and Spark type names of the labelled manifest.
MANIFEST_TRAIN_TYPES = [
    ("passenger_id", "bigint"), ("pclass", "int"), ("name", "string"), ("sex", "string"),
    ("age", "double"), ("sibsp", "int"), ("parch", "int"), ("ticket", "string"),
    ("fare", "double"), ("cabin", "string"), ("embarked", "string"), ("survived", "int"),
    ("recorded_at", "timestamp"), ("loaded_at", "timestamp"),
]


def _present(name: str, kind: str) -> str:
    return f"{name} IS NOT NULL AND NOT isnan({name})" if kind == "double" else f"{name} IS NOT NULL"


COMPLETENESS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {i + 1} AS ordinal, '{kind}' AS column_type, "
    f"count(*) FILTER (WHERE {_present(name, kind)}) AS non_null, count(*) AS row_count "
    f"FROM manifest_train"
    for i, (name, kind) in enumerate(MANIFEST_TRAIN_TYPES))

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v
      FROM manifest_train)"""
    for c in ["passenger_id", "pclass", "age", "sibsp", "parch", "fare", "survived"])

CATEGORICAL_VALUE_COUNTS_SQL = """WITH long AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM manifest_train"
    for c in ["pclass", "sex", "sibsp", "parch", "embarked", "survived"]) + """
), counts AS (
  SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL
  GROUP BY column_name, value
)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM counts"""

APPROX_TOP_TICKETS_SQL = """SELECT ticket, count(*) AS estimated_rows FROM manifest_train
WHERE ticket IS NOT NULL GROUP BY ticket
HAVING count(*) >= (SELECT count(*) FROM manifest_train) * 0.0075"""

SURVIVAL_RATE_BY_TITLE_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {CLEANED_TRAIN_CTE}
SELECT title, pclass, count(*) AS passengers, avg(survived) AS survival_rate
FROM cleaned GROUP BY title, pclass"""
