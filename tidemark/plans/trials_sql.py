"""Reference SQL (DuckDB dialect) for the trial queries in ``tidemark.plans.trials``."""

CANDIDATES_CTE = """dedup AS (
  SELECT DISTINCT ON (run_id, logged_at) * FROM tuning_trials
), per_fold AS (
  SELECT run_id, learner, stage, candidate, param, value, fold, avg(accuracy) AS fold_acc,
         count(*) FILTER (WHERE accuracy IS NULL) AS fold_failed
  FROM dedup GROUP BY run_id, learner, stage, candidate, param, value, fold
), scores AS (
  SELECT run_id, learner, stage, candidate, any_value(param) AS param, any_value(value) AS value,
         count(fold_acc) AS folds, CAST(sum(fold_failed) AS BIGINT) AS failed, avg(fold_acc) AS score
  FROM per_fold GROUP BY run_id, learner, stage, candidate
), ranked AS (
  SELECT *, CASE WHEN score IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY run_id, learner, stage
           ORDER BY round(score, 12) DESC NULLS LAST,
                    CASE WHEN learner = 'forest' AND stage = 5 THEN -candidate ELSE candidate END)
           AS INTEGER) END AS rank
  FROM scores
)"""

TRIAL_LEADERBOARD_SQL = f"""WITH {CANDIDATES_CTE}
SELECT run_id, learner, stage, candidate, param, value, folds, failed, score,
       CASE WHEN score IS NOT NULL THEN CAST(rank() OVER (
         PARTITION BY run_id, learner, stage ORDER BY round(score, 12) DESC NULLS LAST) AS INTEGER) END AS rank
FROM scores"""

STEPWISE_CHOICE_FROM_TRIALS_SQL = f"""WITH {CANDIDATES_CTE}, per_stage AS (
  SELECT run_id, learner, stage, any_value(param) AS param,
         max(CASE WHEN rank = 1 THEN candidate END) AS win_candidate,
         max(CASE WHEN rank = 1 THEN value END) AS win_value,
         max(score) AS best_score, count(score) AS scored
  FROM ranked GROUP BY run_id, learner, stage
), joined AS (
  SELECT p.*, q.best_score AS prev_best FROM per_stage p
  LEFT JOIN per_stage q ON q.run_id = p.run_id AND q.learner = p.learner AND q.stage = p.stage - 1
), decided AS (
  SELECT *, win_candidate IS NOT NULL AND (
           NOT ((learner = 'forest' AND stage = 7) OR (learner IN ('boosting', 'meta') AND stage = 9))
           OR prev_best IS NULL OR round(best_score, 12) > round(prev_best, 12)) AS adopt
  FROM joined
)
SELECT run_id, learner, stage, param,
       CAST(CASE WHEN adopt THEN win_candidate END AS INTEGER) AS chosen_candidate,
       CASE WHEN adopt THEN win_value END AS chosen_value,
       best_score, CAST(scored AS BIGINT) AS scored
FROM decided"""
