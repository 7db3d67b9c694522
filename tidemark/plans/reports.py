"""Profiles and reports over the manifests: completeness, summaries, value
frequencies, survival rates, approximate sketches and domain checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.functions.text import nan_to_null
from tidemark.operators.profiling import approx_quantiles, describe, profile, value_counts
from tidemark.plans import manifest as M
from tidemark.plans.cleaning import TRAIN, current_train
from tidemark.session import work_path
from tidemark.sources.tables import materialize, read_parquet_table

NUMERIC_COLUMNS = ["passenger_id", "pclass", "age", "sibsp", "parch", "fare", "survived"]
CATEGORICAL_COLUMNS = ["pclass", "sex", "sibsp", "parch", "embarked", "survived"]
SKETCH_COLUMNS = ["age", "fare", "sibsp", "parch"]


def raw_train(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, TRAIN)


def completeness_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(raw_train(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return describe(raw_train(spark, root), NUMERIC_COLUMNS)


def categorical_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(raw_train(spark, root), CATEGORICAL_COLUMNS)


def approx_numeric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(raw_train(spark, root), SKETCH_COLUMNS)


def approx_distinct_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimates (1% relative standard deviation) of distinct
    match keys and tickets among current labelled records."""
    df = current_train(spark, root)
    est = df.agg(F.approx_count_distinct(T.match_key("name"), 0.01).alias("m"),
                 F.approx_count_distinct("ticket", 0.01).alias("t"))
    return est.select(F.inline(F.array(
        F.struct(F.lit("match_key").alias("measure"), F.col("m").cast("bigint").alias("estimate")),
        F.struct(F.lit("ticket").alias("measure"), F.col("t").cast("bigint").alias("estimate")))))


def approx_top_tickets(spark: SparkSession, root: str, report_share: float = 0.0075) -> DataFrame:
    """Tickets held by a large share of all rows (repeats included).

    Counts are aggregated map-side first, so the hot group ticket never travels
    as raw rows; tickets at or above ``report_share`` of the rows are reported,
    which keeps every ticket over 1% and none under 0.5%. The counts are exact.
    """
    df = raw_train(spark, root)
    total = df.count()
    counts = (df.where(F.col("ticket").isNotNull())
                .groupBy("ticket").agg(F.count(F.lit(1)).alias("estimated_rows")))
    return counts.where(F.col("estimated_rows") >= F.lit(total * report_share))


def approx_group_median_age(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median known age per (sex_male, pclass); n is exact."""
    df = current_train(spark, root).withColumns(
        {"sex_male": T.sex_is_male("sex"), "age_k": nan_to_null("age")})
    known = df.where(F.col("sex_male").isNotNull() & F.col("pclass").isNotNull()
                     & F.col("age_k").isNotNull())
    return known.groupBy("sex_male", "pclass").agg(
        F.count("age_k").alias("n"),
        F.percentile_approx("age_k", 0.5, accuracy).alias("median_age"))


def survival_rate_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate and passenger count per collapsed title and class."""
    _, cleaned = M.clean_training(current_train(spark, root))
    return (cleaned.groupBy("title", "pclass")
                   .agg(F.count(F.lit(1)).alias("passengers"),
                        F.avg("survived").alias("survival_rate")))


def domain_rules() -> dict[str, Column]:
    """Failing condition of each domain rule of the raw passenger schema. Missing
    age, fare, cabin or port alone are not failures; case and spaces count."""
    age, fare, port = F.col("age"), F.col("fare"), F.col("embarked")
    outside = lambda name, *allowed: ~F.coalesce(F.col(name).isin(*allowed), F.lit(False))
    return {
        "pclass_domain": outside("pclass", 1, 2, 3),
        "sex_domain": outside("sex", "male", "female"),
        "age_value": F.isnan(age) | (age < 0) | (age > 120),
        "fare_value": F.isnan(fare) | (fare < 0),
        "port_domain": port.isNotNull() & outside("embarked", "S", "C", "Q"),
        "label_domain": outside("survived", 0, 1),
        "name_form": ~F.coalesce(F.col("name").rlike(r"(?s), .*\."), F.lit(False)),
        "load_order": F.col("loaded_at") < F.col("recorded_at"),
    }


def with_broken_rules(rows: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each row breaks."""
    names = [F.when(broken, F.lit(name)) for name, broken in domain_rules().items()]
    return rows.withColumn("broken_rules", F.array_compact(F.array(*names)))


def validate_manifest_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per labelled manifest row and rule it breaks. Failing rows go to a
    quarantine table with their rules, the others unchanged to a table of valid rows."""
    checked = with_broken_rules(raw_train(spark, root))
    failing = F.size("broken_rules") > 0
    quarantine = materialize(checked.where(failing), work_path(spark, "manifest_quarantine", fresh=True))
    materialize(checked.where(~failing).drop("broken_rules"), work_path(spark, "manifest_valid", fresh=True))
    return quarantine.select(M.KEY, "recorded_at", F.explode("broken_rules").alias("rule"))
