"""Reference SQL (DuckDB dialect) for the family queries."""

from tidemark.plans.cleaning_sql import CURRENT_SCORE_CTE, CURRENT_TRAIN_CTE, MATCH_KEY_EXPR, RAW_TITLE_EXPR, TITLE_FROM_RAW_EXPR

# Every matching woman and man are paired; couples are the pairs in which both occur once.
SPOUSE_SIBLING_SPLIT_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {CURRENT_SCORE_CTE}, pool AS (
  SELECT 'train' AS source, passenger_id, name, sex, sibsp, ticket FROM cur
  UNION ALL SELECT 'score', passenger_id, name, sex, sibsp, ticket FROM cur_s
), titled AS (
  SELECT *, {MATCH_KEY_EXPR} AS match_key, {RAW_TITLE_EXPR} AS raw_title FROM pool
), people AS (
  SELECT *, {TITLE_FROM_RAW_EXPR} AS title FROM titled
), pairs AS (
  SELECT w.source AS ws, w.passenger_id AS wife, m.source AS ms, m.passenger_id AS husband
  FROM people w JOIN people m ON w.match_key = m.match_key AND w.ticket = m.ticket
  WHERE w.sex = 'female' AND w.title = 'Mrs' AND m.sex = 'male' AND w.sibsp >= 1 AND m.sibsp >= 1
), couples AS (
  SELECT * FROM pairs
  QUALIFY count(*) OVER (PARTITION BY ws, wife) = 1 AND count(*) OVER (PARTITION BY ms, husband) = 1
), spouses AS (
  SELECT ws AS source, wife AS passenger_id, husband AS spouse_id FROM couples
  UNION ALL SELECT ms, husband, wife FROM couples
)
SELECT source, passenger_id, spouse_id, (spouse_id IS NOT NULL)::INT AS spouses,
       sibsp - (spouse_id IS NOT NULL)::INT AS siblings
FROM pool LEFT JOIN spouses USING (source, passenger_id)"""
