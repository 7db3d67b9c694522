"""Reference SQL (DuckDB dialect) for the feature queries in ``tidemark.plans.features``."""

from tidemark.plans.cleaning_sql import (CLEANED_TRAIN_CTE, CURRENT_SCORE_CTE, CURRENT_TRAIN_CTE,
                                         PREPARE_SCORING_MANIFEST_SQL)

# Indicator and cross columns over a cleaned table aliased as "c".
INDICATORS = """coalesce(CAST(pclass = 1 AS INTEGER), 0) AS Pclass_1,
  coalesce(CAST(pclass = 2 AS INTEGER), 0) AS Pclass_2,
  coalesce(CAST(pclass = 3 AS INTEGER), 0) AS Pclass_3,
  coalesce(CAST(embarked = 'C' AS INTEGER), 0) AS Emb_C,
  coalesce(CAST(embarked = 'Q' AS INTEGER), 0) AS Emb_Q,
  coalesce(CAST(embarked = 'S' AS INTEGER), 0) AS Emb_S,
  CAST(embarked IS NULL AS INTEGER) AS Emb_nan,
  coalesce(CAST(deck = 'AB' AS INTEGER), 0) AS Fl_AB,
  coalesce(CAST(deck = 'CD' AS INTEGER), 0) AS Fl_CD,
  coalesce(CAST(deck = 'EFG' AS INTEGER), 0) AS Fl_EFG,
  CAST(deck IS NULL AS INTEGER) AS Fl_nan,
  coalesce(CAST(title = 'Dr' AS INTEGER), 0) AS Ti_Dr,
  coalesce(CAST(title = 'Master' AS INTEGER), 0) AS Ti_Master,
  coalesce(CAST(title = 'Mil' AS INTEGER), 0) AS Ti_Mil,
  coalesce(CAST(title = 'Miss' AS INTEGER), 0) AS Ti_Miss,
  coalesce(CAST(title = 'Mr' AS INTEGER), 0) AS Ti_Mr,
  coalesce(CAST(title = 'Mrs' AS INTEGER), 0) AS Ti_Mrs,
  coalesce(CAST(title = 'Other' AS INTEGER), 0) AS Ti_Other,
  coalesce(CAST(title = 'Rev' AS INTEGER), 0) AS Ti_Rev,
  coalesce(CAST(age_band = 'C' AS INTEGER), 0) AS Age_ct_C,
  coalesce(CAST(age_band = 'A' AS INTEGER), 0) AS Age_ct_A,
  coalesce(CAST(age_band = 'S' AS INTEGER), 0) AS Age_ct_S,
  coalesce(CAST(NOT sex_male AND pclass = 1 AS INTEGER), 0) AS F_1,
  coalesce(CAST(NOT sex_male AND pclass = 2 AS INTEGER), 0) AS F_2,
  coalesce(CAST(NOT sex_male AND pclass = 3 AS INTEGER), 0) AS F_3,
  coalesce(CAST(sex_male AND pclass = 1 AS INTEGER), 0) AS M_1,
  coalesce(CAST(sex_male AND pclass = 2 AS INTEGER), 0) AS M_2,
  coalesce(CAST(sex_male AND pclass = 3 AS INTEGER), 0) AS M_3,
  coalesce(CAST(NOT sex_male AND NOT coalesce(parch >= 1, false) AS INTEGER), 0) AS F_False,
  coalesce(CAST(NOT sex_male AND coalesce(parch >= 1, false) AS INTEGER), 0) AS F_True,
  coalesce(CAST(sex_male AND NOT coalesce(parch >= 1, false) AS INTEGER), 0) AS M_False,
  coalesce(CAST(sex_male AND coalesce(parch >= 1, false) AS INTEGER), 0) AS M_True,
  coalesce(CAST(NOT sex_male AND age_band = 'A' AS INTEGER), 0) AS F_A,
  coalesce(CAST(NOT sex_male AND age_band = 'C' AS INTEGER), 0) AS F_C,
  coalesce(CAST(sex_male AND age_band = 'A' AS INTEGER), 0) AS M_A,
  coalesce(CAST(sex_male AND age_band = 'C' AS INTEGER), 0) AS M_C,
  coalesce(CAST(sex_male AND age_band = 'S' AS INTEGER), 0) AS M_S"""

MOMENTS_CTE = """moments AS (
  SELECT avg(age) AS age_mean, stddev_samp(age) AS age_std,
         avg(fare) AS fare_mean, stddev_samp(fare) AS fare_std FROM cleaned
)"""

ZSCORES = """CASE WHEN age_std IS NULL OR age_std = 0 THEN NULL ELSE (age - age_mean) / age_std END AS Age_z,
  CASE WHEN fare_std IS NULL OR fare_std = 0 THEN NULL ELSE (fare - fare_mean) / fare_std END AS Fare_z"""

BASE_LIST = ["CAST(Sex AS DOUBLE)", "SibSp", "Parch", "Pclass_1", "Pclass_2", "Pclass_3", "Emb_C",
             "Emb_Q", "Emb_S", "Emb_nan", "Age_ct_C", "Age_ct_A", "Age_ct_S", "Sp_ct", "Age_z",
             "Fare_z", "Ti_Dr", "Ti_Master", "Ti_Mil", "Ti_Miss", "Ti_Mr", "Ti_Mrs", "Ti_Other",
             "Ti_Rev", "Fl_AB", "Fl_CD", "Fl_EFG", "Fl_nan"]
CROSS_LIST = ["F_1", "F_2", "F_3", "M_1", "M_2", "M_3", "F_False", "F_True", "M_False", "M_True",
              "F_A", "F_C", "M_A", "M_C", "M_S"]


def _array(names):
    return "[" + ", ".join(f"coalesce(CAST({n} AS DOUBLE), 0.0)" for n in names) + "]"


BASE_ARRAY = _array(BASE_LIST)
CROSSED_ARRAY = _array(BASE_LIST + CROSS_LIST)

FEATURES_CTE = f"""{MOMENTS_CTE}, feats AS (
  SELECT passenger_id, survived, CAST(sex_male AS INTEGER) AS Sex, sibsp AS SibSp, parch AS Parch,
         peer_count AS Sp_ct, {INDICATORS}, {ZSCORES}
  FROM cleaned, moments
)"""

TRAIN_BASE = f"WITH {CURRENT_TRAIN_CTE}, {CLEANED_TRAIN_CTE}"

ONE_HOT_CLASS_PORT_DECK_SQL = f"""{TRAIN_BASE}, {FEATURES_CTE}
SELECT passenger_id, Pclass_1, Pclass_2, Pclass_3, Emb_C, Emb_Q, Emb_S, Emb_nan,
       Fl_AB, Fl_CD, Fl_EFG, Fl_nan FROM feats"""

TITLE_BAND_INDICATORS_SQL = f"""{TRAIN_BASE}, {FEATURES_CTE}
SELECT passenger_id, Ti_Dr, Ti_Master, Ti_Mil, Ti_Miss, Ti_Mr, Ti_Mrs, Ti_Other, Ti_Rev,
       Age_ct_C, Age_ct_A, Age_ct_S FROM feats"""

GENDER_CROSS_INDICATORS_SQL = f"""{TRAIN_BASE}, {FEATURES_CTE}
SELECT passenger_id, {", ".join(CROSS_LIST)} FROM feats"""

SELF_ZSCORE_AGE_FARE_SQL = f"""{TRAIN_BASE}, {FEATURES_CTE}
SELECT passenger_id, Age_z, Fare_z FROM feats"""

IMPUTED_MOMENTS_SQL = f"""{TRAIN_BASE}
SELECT 'age' AS column_name, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std FROM cleaned
UNION ALL
SELECT 'fare', count(fare), avg(fare), stddev_samp(fare) FROM cleaned"""

ASSEMBLE_BASE_FEATURES_SQL = f"""{TRAIN_BASE}, {FEATURES_CTE}
SELECT passenger_id, {BASE_ARRAY} AS features, CAST(survived AS DOUBLE) AS label FROM feats"""

ASSEMBLE_CROSSED_FEATURES_SQL = f"""{TRAIN_BASE}, {FEATURES_CTE}
SELECT passenger_id, {CROSSED_ARRAY} AS features, CAST(survived AS DOUBLE) AS label FROM feats"""

# Scoring rows: the prepared scoring table, scaled with the labelled moments.
_PREPARED = PREPARE_SCORING_MANIFEST_SQL.replace("WITH ", "", 1)
_PREPARED_HEAD, _PREPARED_SELECT = _PREPARED.rsplit("\nSELECT passenger_id, pclass", 1)
SCORING_FEATURES_CTE = f"""WITH {_PREPARED_HEAD}, prepared AS (
SELECT passenger_id, pclass{_PREPARED_SELECT}
), {MOMENTS_CTE}, sfeats AS (
  SELECT passenger_id, CAST(sex_male AS INTEGER) AS Sex, sibsp AS SibSp, parch AS Parch,
         peer_count AS Sp_ct, {INDICATORS}, {ZSCORES}
  FROM prepared, moments
)"""

TRANSFERRED_ZSCORE_SCORING_SQL = f"""{SCORING_FEATURES_CTE}
SELECT passenger_id, Age_z, Fare_z FROM sfeats"""

ALIGN_SCORING_COLUMNS_SQL = f"""{SCORING_FEATURES_CTE}
SELECT passenger_id, {BASE_ARRAY} AS features FROM sfeats"""

CROSSED_NAMES = ["Sex", "SibSp", "Parch"] + BASE_LIST[3:] + CROSS_LIST

# One-way ANOVA per feature position; constant features and undefined ratios give NULL.
ANOVA_F_SCORES_SQL = f"""{TRAIN_BASE}, {FEATURES_CTE}, rows AS (
  SELECT {CROSSED_ARRAY} AS features, CAST(survived AS DOUBLE) AS label FROM feats
), long AS (
  SELECT label, generate_subscripts(features, 1) AS position, unnest(features) AS x FROM rows
), per_class AS (
  SELECT position, label, count(*) AS n, avg(x) AS m, var_pop(x) AS v, min(x) AS lo, max(x) AS hi
  FROM long GROUP BY position, label
), grand AS (
  SELECT position, sum(n * m) / sum(n) AS gm FROM per_class GROUP BY position
), per AS (
  SELECT position, sum(n) AS n, count(*) AS g, sum(n * (m - gm) * (m - gm)) AS ssb,
         sum(n * v) AS ssw, min(lo) AS lo, max(hi) AS hi
  FROM per_class JOIN grand USING (position) GROUP BY position
)
SELECT list_extract({[n for n in CROSSED_NAMES]}, position) AS feature,
       CAST(position AS INTEGER) AS position,
       CASE WHEN lo < hi AND g >= 2 AND n > g AND ssw > 0
            THEN (ssb / (g - 1)) / (ssw / (n - g)) END AS f_score,
       coalesce(lo < hi AND g >= 2 AND n > g AND ssw = 0 AND ssb > 0, false) AS separable
FROM per"""

# Naive Bayes parameters: priors, class means and population variances widened
# by 1e-9 times the largest feature variance over all rows.
GAUSSIAN_NAIVE_BAYES_FIT_SQL = f"""{TRAIN_BASE}, {FEATURES_CTE}, rows AS (
  SELECT {BASE_ARRAY} AS features, CAST(survived AS DOUBLE) AS label FROM feats
), long AS (
  SELECT label, generate_subscripts(features, 1) AS position, unnest(features) AS x FROM rows
), overall AS (
  SELECT max(v) AS max_var FROM (SELECT var_pop(x) AS v FROM long GROUP BY position)
), per AS (
  SELECT label, position, count(*) AS n, avg(x) AS m, var_pop(x) AS v FROM long GROUP BY label, position
)
SELECT label, list_extract({["Sex", "SibSp", "Parch"] + BASE_LIST[3:]}, position) AS feature,
       n / (SELECT count(*) FROM rows) AS prior, m AS mean, v + 1e-9 * max_var AS variance
FROM per, overall"""
