"""Reference SQL (DuckDB dialect) for the split and fold queries in ``tidemark.plans.splits``."""

from tidemark.plans.cleaning_sql import CURRENT_TRAIN_CTE

# Seeded 60-bit hash of the key: first 15 hex digits of md5('<seed>:<key>').
SEEDED_HASH = "('0x' || substr(md5(concat('7132016:', CAST(passenger_id AS VARCHAR))), 1, 15))::BIGINT"

HOLDOUT_CTE = f"""ranked AS (
  SELECT passenger_id, survived,
         row_number() OVER (ORDER BY {SEEDED_HASH}, passenger_id) - 1 AS ord,
         count(*) OVER () AS n
  FROM cur
), split AS (
  SELECT passenger_id, survived, ord < ceil(0.1 * n) AS in_holdout FROM ranked
)"""

HOLDOUT_SPLIT_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {HOLDOUT_CTE}
SELECT passenger_id, in_holdout FROM split"""

SHUFFLED_STRATIFIED_FOLDS_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {HOLDOUT_CTE}, part AS (
  SELECT passenger_id, survived FROM split WHERE NOT in_holdout
)
SELECT passenger_id, survived,
       CAST((row_number() OVER (PARTITION BY survived ORDER BY {SEEDED_HASH}, passenger_id) - 1) % 10
            AS INTEGER) AS fold
FROM part"""

ORDERED_STRATIFIED_FOLDS_SQL = f"""WITH {CURRENT_TRAIN_CTE}, ranked AS (
  SELECT passenger_id, survived,
         row_number() OVER (PARTITION BY survived ORDER BY passenger_id) - 1 AS ord,
         count(*) OVER (PARTITION BY survived) AS m
  FROM cur
), parts AS (
  SELECT *, m // 10 AS q, m % 10 AS r FROM ranked
)
SELECT passenger_id, survived,
       CAST(CASE WHEN ord < r * (q + 1) THEN ord // (q + 1) ELSE r + (ord - r * (q + 1)) // q END
            AS INTEGER) AS fold
FROM parts"""
