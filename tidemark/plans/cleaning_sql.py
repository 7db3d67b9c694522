"""Reference SQL (DuckDB dialect) for the cleaning queries.

Each constant states in plain SQL what the matching query in
``tidemark.plans.cleaning`` returns, over views named after the tables. Tests
run them in DuckDB and compare the rows with the Spark result.
"""

# Current records: the latest version of each passenger.
CURRENT_TRAIN_CTE = """cur AS (
  SELECT * FROM manifest_train
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) = 1
)"""

CURRENT_SCORE_CTE = """cur_s AS (
  SELECT * FROM manifest_score
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) = 1
)"""

# Recoded sex and NaN-free age and fare, then group means over known values.
IMPUTED_CTES = """base AS (
  SELECT *, CASE sex WHEN 'male' THEN true WHEN 'female' THEN false END AS sex_male,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age0,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0
  FROM cur
), age_means AS (
  SELECT sex_male, pclass, avg(age0) AS age_mean FROM base
  WHERE sex_male IS NOT NULL AND pclass IS NOT NULL AND age0 IS NOT NULL GROUP BY sex_male, pclass
), fare_means AS (
  SELECT pclass, avg(fare0) AS fare_mean FROM base
  WHERE pclass IS NOT NULL AND fare0 IS NOT NULL GROUP BY pclass
), imputed AS (
  SELECT base.*, coalesce(age0, age_mean) AS age_i, coalesce(fare0, fare_mean) AS fare_i,
         age0 IS NULL AND age_mean IS NOT NULL AS age_filled,
         fare0 IS NULL AND fare_mean IS NOT NULL AS fare_filled
  FROM base LEFT JOIN age_means USING (sex_male, pclass) LEFT JOIN fare_means USING (pclass)
)"""

AGE_BAND_EXPR = """CASE WHEN age_i > 0 AND age_i <= 14.9 THEN 'C'
            WHEN age_i > 14.9 AND age_i <= 54.9 THEN 'A'
            WHEN age_i > 54.9 AND age_i <= 99 THEN 'S' END"""

RAW_TITLE_EXPR = """CASE WHEN regexp_matches(name, '(?s), (.*)\\.')
            THEN regexp_extract(name, '(?s), (.*)\\.', 1) END"""

TITLE_FROM_RAW_EXPR = """CASE regexp_replace(raw_title, '(?s)Mrs\\. .*', 'Mrs')
            WHEN 'Col' THEN 'Mil' WHEN 'Major' THEN 'Mil' WHEN 'Capt' THEN 'Mil'
            WHEN 'Mlle' THEN 'Miss' WHEN 'Mme' THEN 'Mrs'
            ELSE regexp_replace(raw_title, '(?s)Mrs\\. .*', 'Mrs') END"""

MATCH_KEY_EXPR = """regexp_replace(regexp_replace(name, '(?s) \\(.*\\)', '', 'g'), '(?s), M.*\\.', ', ', 'g')"""

DECK_LETTER_EXPR = """CASE WHEN regexp_matches(substr(cabin, 1, 1), '^[A-Z]$') AND substr(cabin, 1, 1) <> 'T'
            THEN substr(cabin, 1, 1) END"""

DECK_FROM_LETTER_EXPR = """CASE deck_letter WHEN 'A' THEN 'AB' WHEN 'B' THEN 'AB' WHEN 'C' THEN 'CD'
            WHEN 'D' THEN 'CD' WHEN 'E' THEN 'EFG' WHEN 'F' THEN 'EFG' WHEN 'G' THEN 'EFG'
            ELSE deck_letter END"""

CURRENT_MANIFEST_SQL = f"WITH {CURRENT_TRAIN_CTE} SELECT * FROM cur"

PREVIEW_FIRST_ROWS_SQL = f"WITH {CURRENT_TRAIN_CTE} SELECT * FROM cur ORDER BY passenger_id LIMIT 5"

RECODE_PASSENGER_FLAGS_SQL = f"""WITH {CURRENT_TRAIN_CTE}
SELECT passenger_id, CASE sex WHEN 'male' THEN true WHEN 'female' THEN false END AS sex_male,
       cabin IS NOT NULL AS cabin_known, coalesce(parch >= 1, false) AS has_parch
FROM cur"""

IMPUTE_AGE_FARE_BY_GROUP_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {IMPUTED_CTES}
SELECT passenger_id, age_i AS age, fare_i AS fare, age_filled, fare_filled FROM imputed"""

DECK_GROUP_FROM_CABIN_SQL = f"""WITH {CURRENT_TRAIN_CTE}, letters AS (
  SELECT passenger_id, {DECK_LETTER_EXPR} AS deck_letter FROM cur
)
SELECT passenger_id, deck_letter, {DECK_FROM_LETTER_EXPR} AS deck FROM letters"""

AGE_BAND_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {IMPUTED_CTES}
SELECT passenger_id, age_i AS age, {AGE_BAND_EXPR} AS age_band FROM imputed"""

SURVIVAL_RATE_BY_SEX_CLASS_BAND_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {IMPUTED_CTES}, banded AS (
  SELECT *, {AGE_BAND_EXPR} AS age_band FROM imputed
)
SELECT sex, pclass, age_band, count(*) AS passengers, avg(survived) AS survival_rate
FROM banded GROUP BY sex, pclass, age_band"""

TITLES_CTE = f"""raw AS (
  SELECT *, {RAW_TITLE_EXPR} AS raw_title FROM cur
), titled AS (
  SELECT *, {TITLE_FROM_RAW_EXPR} AS title FROM raw
)"""

NORMALIZED_TITLE_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {TITLES_CTE}
SELECT passenger_id, raw_title, title FROM titled"""

TITLE_GROUP_COUNT_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {TITLES_CTE}
SELECT passenger_id, title,
       CASE WHEN title IS NOT NULL THEN count(*) OVER (PARTITION BY title) END AS title_count
FROM titled"""

TITLE_VALUE_COUNTS_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {TITLES_CTE}, counts AS (
  SELECT title, count(*) AS count FROM titled WHERE title IS NOT NULL GROUP BY title
)
SELECT title, count, CAST(row_number() OVER (ORDER BY count DESC, title ASC) AS INTEGER) AS rank
FROM counts"""

COLLAPSE_RARE_TITLES_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {TITLES_CTE}, counted AS (
  SELECT *, count(title) OVER (PARTITION BY title) AS n FROM titled
)
SELECT passenger_id, CASE WHEN title IS NULL THEN NULL WHEN n < 5 THEN 'Other' ELSE title END AS title
FROM counted"""

NAME_MATCH_KEY_SQL = f"""WITH {CURRENT_TRAIN_CTE}
SELECT passenger_id, {MATCH_KEY_EXPR} AS match_key FROM cur"""

SPOUSE_PEER_COUNT_SQL = f"""WITH {CURRENT_TRAIN_CTE}, keyed AS (
  SELECT passenger_id, {MATCH_KEY_EXPR} AS match_key FROM cur
)
SELECT passenger_id, match_key,
       CASE WHEN match_key IS NOT NULL THEN count(*) OVER (PARTITION BY match_key) - 1 END AS peer_count
FROM keyed"""

PEER_COUNT_WITH_SCORING_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {CURRENT_SCORE_CTE}, pool AS (
  SELECT {MATCH_KEY_EXPR} AS match_key FROM cur
  UNION ALL SELECT {MATCH_KEY_EXPR} FROM cur_s
), counts AS (
  SELECT match_key, count(*) AS n FROM pool WHERE match_key IS NOT NULL GROUP BY match_key
), keyed AS (
  SELECT passenger_id, {MATCH_KEY_EXPR} AS match_key FROM cur_s
)
SELECT passenger_id, keyed.match_key, n - 1 AS peer_count
FROM keyed LEFT JOIN counts USING (match_key)"""

CLEANED_TRAIN_CTE = f"""{IMPUTED_CTES}, derived AS (
  SELECT *, {AGE_BAND_EXPR} AS age_band, {RAW_TITLE_EXPR} AS raw_title,
         {DECK_LETTER_EXPR} AS deck_letter, {MATCH_KEY_EXPR} AS match_key
  FROM imputed
), titled AS (
  SELECT *, {TITLE_FROM_RAW_EXPR} AS title_norm, {DECK_FROM_LETTER_EXPR} AS deck FROM derived
), counted AS (
  SELECT *, count(title_norm) OVER (PARTITION BY title_norm) AS title_n,
         CASE WHEN match_key IS NOT NULL THEN count(*) OVER (PARTITION BY match_key) - 1 END AS peer_count
  FROM titled
), cleaned AS (
  SELECT passenger_id, survived, pclass, sex_male, age_i AS age, fare_i AS fare, sibsp, parch,
         embarked, deck, age_band,
         CASE WHEN title_norm IS NULL THEN NULL WHEN title_n < 5 THEN 'Other' ELSE title_norm END AS title,
         match_key, peer_count
  FROM counted
)"""

CLEAN_TRAINING_MANIFEST_SQL = f"WITH {CURRENT_TRAIN_CTE}, {CLEANED_TRAIN_CTE} SELECT * FROM cleaned"

PREPARE_SCORING_MANIFEST_SQL = f"""WITH {CURRENT_TRAIN_CTE}, {CURRENT_SCORE_CTE}, {CLEANED_TRAIN_CTE},
kept_titles AS (SELECT DISTINCT title FROM cleaned WHERE title <> 'Other'),
sbase AS (
  SELECT *, CASE sex WHEN 'male' THEN true WHEN 'female' THEN false END AS sex_male,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age0,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0
  FROM cur_s
), simputed AS (
  SELECT sbase.*, coalesce(age0, age_mean) AS age_i, coalesce(fare0, fare_mean) AS fare_i
  FROM sbase LEFT JOIN age_means USING (sex_male, pclass) LEFT JOIN fare_means USING (pclass)
), sderived AS (
  SELECT *, {AGE_BAND_EXPR} AS age_band, {RAW_TITLE_EXPR} AS raw_title,
         {DECK_LETTER_EXPR} AS deck_letter, {MATCH_KEY_EXPR} AS match_key
  FROM simputed
), stitled AS (
  SELECT *, {TITLE_FROM_RAW_EXPR} AS title_norm, {DECK_FROM_LETTER_EXPR} AS deck FROM sderived
), pool AS (
  SELECT match_key FROM cleaned UNION ALL SELECT match_key FROM stitled
), pool_counts AS (
  SELECT match_key, count(*) AS n FROM pool WHERE match_key IS NOT NULL GROUP BY match_key
)
SELECT passenger_id, pclass, sex_male, age_i AS age, fare_i AS fare, sibsp, parch, embarked, deck,
       age_band,
       CASE WHEN title_norm IS NULL THEN NULL
            WHEN title_norm IN (SELECT title FROM kept_titles) THEN title_norm ELSE 'Other' END AS title,
       stitled.match_key, n - 1 AS peer_count
FROM stitled LEFT JOIN pool_counts USING (match_key)"""
