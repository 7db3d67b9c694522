"""Reference SQL (DuckDB dialect) for the vote queries in ``tidemark.plans.votes``."""

from tidemark.plans.cleaning_sql import CURRENT_TRAIN_CTE

MODELS = ["rf", "gboost", "svm", "nb", "logit"]

LATEST_VOTES_CTE = """latest AS (
  SELECT * FROM model_votes
  QUALIFY row_number() OVER (PARTITION BY passenger_id, model ORDER BY scored_at DESC) = 1
)"""

_PIVOT = ",\n       ".join(
    f"CAST(max(CASE WHEN model = '{m}' THEN prediction END) AS INTEGER) AS {m}_pred" for m in MODELS)
_HAS_ALL = " AND ".join(f"max(CASE WHEN model = '{m}' THEN 1 ELSE 0 END) = 1" for m in MODELS)

JOIN_BASE_VOTES_SQL = f"""WITH {LATEST_VOTES_CTE}
SELECT passenger_id, split,
       {_PIVOT}
FROM latest GROUP BY passenger_id, split HAVING {_HAS_ALL}"""

_PAIRS = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS model_a, '{b}' AS model_b,
       count(*) FILTER (WHERE {a}_pred IS NOT NULL AND {b}_pred IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a}_pred IS NOT NULL AND {b}_pred IS NOT NULL) >= 2
             AND stddev_samp({a}_pred) FILTER (WHERE {b}_pred IS NOT NULL) > 0
             AND stddev_samp({b}_pred) FILTER (WHERE {a}_pred IS NOT NULL) > 0
            THEN corr({a}_pred, {b}_pred) END AS corr
FROM wide"""
    for a in MODELS for b in MODELS)

BASE_VOTE_CORRELATIONS_SQL = f"""WITH {LATEST_VOTES_CTE}, wide AS (
  SELECT passenger_id, {_PIVOT}
  FROM latest WHERE split = 'holdout' GROUP BY passenger_id
)
{_PAIRS}"""

BASE_VOTE_HOLDOUT_ACCURACY_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {LATEST_VOTES_CTE}, h AS (
  SELECT * FROM latest WHERE split = 'holdout'
), scored AS (
  SELECT h.model, h.prediction, cur.survived FROM h JOIN cur USING (passenger_id)
  WHERE h.prediction IS NOT NULL AND cur.survived IS NOT NULL
), per AS (
  SELECT model, count(*) AS n, count(*) FILTER (WHERE prediction = survived) AS correct,
         avg(survived) AS rate FROM scored GROUP BY model
)
SELECT m.model, coalesce(n, 0) AS n, coalesce(correct, 0) AS correct,
       CASE WHEN n > 0 THEN correct / n END AS accuracy,
       CASE WHEN n > 0 THEN greatest(rate, 1 - rate) END AS majority_rate
FROM (SELECT DISTINCT model FROM h) m LEFT JOIN per USING (model)"""

_ZIP = ",\n       ".join(
    f"CAST(max(CASE WHEN model = '{m}' THEN prediction END) AS INTEGER) AS {m}_pred" for m in MODELS)

ZIP_VOTES_BY_RANK_SQL = f"""WITH {LATEST_VOTES_CTE}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY scored_at, passenger_id) AS position
  FROM latest WHERE split = 'holdout'
)
SELECT position, {_ZIP},
       max(CASE WHEN model = 'rf' THEN passenger_id END) AS rf_passenger,
       min(passenger_id) = max(passenger_id) AS same_passenger
FROM ranked GROUP BY position HAVING {_HAS_ALL}"""

VOTE_RESCORE_WORKLIST_SQL = """WITH latest AS (
  SELECT * FROM model_votes QUALIFY row_number() OVER (PARTITION BY passenger_id, split, model ORDER BY scored_at DESC) = 1
), people AS (
  SELECT passenger_id, 'scoring' AS split, max_by(loaded_at, recorded_at) AS loaded_at FROM manifest_score GROUP BY passenger_id
  UNION ALL
  SELECT passenger_id, 'holdout', max_by(loaded_at, recorded_at) FROM manifest_train
  WHERE passenger_id IN (SELECT passenger_id FROM model_votes WHERE split = 'holdout' AND model IN ('rf', 'gboost', 'svm', 'nb', 'logit'))
  GROUP BY passenger_id
), judged AS (
  SELECT p.passenger_id, p.split, m.model, v.scored_at,
         CASE WHEN v.passenger_id IS NULL THEN 'missing' WHEN v.prediction IS NULL THEN 'null'
              WHEN p.loaded_at > v.scored_at THEN 'stale' END AS reason
  FROM people p CROSS JOIN (VALUES ('rf'), ('gboost'), ('svm'), ('nb'), ('logit')) m(model)
  LEFT JOIN latest v ON v.passenger_id = p.passenger_id AND v.split = p.split AND v.model = m.model
)
SELECT passenger_id, split, model, reason, scored_at FROM judged WHERE reason IS NOT NULL"""
