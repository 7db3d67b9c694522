"""How attributes relate to survival, and how two tables differ."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.plans.cleaning import clean_training_manifest, current_score, current_train

#: Attributes whose pairs are compared, in the order of the report.
ATTRIBUTES = ["pclass", "sex_male", "embarked", "deck", "age_band", "title", "has_parch"]
CATEGORIES = ["pclass", "sex", "embarked", "deck", "title"]
NUMBERS = ["age", "fare", "sibsp", "parch"]


def _level(name: str) -> Column:
    """Text of a level; a missing value is a level of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def pair_information(rows: DataFrame, attributes: list[str], label: str) -> DataFrame:
    """Mutual information, in nats, of a 0/1 label with each attribute and each pair of them.

    Rows are counted once by all attributes together. Everything else is added up from
    these cells, so the table is read once however many pairs there are."""
    cells = rows.groupBy(*(_level(a).alias(a) for a in attributes), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    pairs = [(a, a) for a in attributes] + list(combinations(attributes, 2))
    counted = (cells.select("label", "n", F.inline(F.array(*(
        F.struct(F.lit(a).alias("attribute_a"), F.lit(b).alias("attribute_b"), F.col(a).alias("level_a"), F.col(b).alias("level_b")) for a, b in pairs))))
        .groupBy("attribute_a", "attribute_b", "level_a", "level_b")
        .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("ones"), F.sum("n").alias("n")))
    # With f(n) = n ln n, the information is (f(all) + sum f(cell) - sum f(level) - sum f(label)) / all.
    f = lambda n: F.when(n > 0, n * F.ln(n)).otherwise(0.0)
    ones, n = F.col("ones"), F.col("n")
    info = (f(F.sum(n)) + F.sum(f(ones) + f(n - ones) - f(n)) - f(F.sum(ones)) - f(F.sum(n - ones))) / F.sum(n)
    told = counted.groupBy("attribute_a", "attribute_b").agg(F.count(F.lit(1)).alias("levels"), F.greatest(info, F.lit(0.0)).alias("info_pair"))
    alone = told.where("attribute_a = attribute_b")
    one = lambda side: alone.select(F.col("attribute_a").alias(f"attribute_{side}"), F.col("info_pair").alias(f"info_{side}"))
    return (told.where("attribute_a <> attribute_b").join(one("a"), "attribute_a").join(one("b"), "attribute_b")
            .select("attribute_a", "attribute_b", "levels", "info_a", "info_b", "info_pair",
                    (F.col("info_pair") - F.greatest("info_a", "info_b")).alias("gain")))


def attribute_pair_information(spark: SparkSession, root: str) -> DataFrame:
    """What each pair of passenger attributes tells about survival, beyond the better one alone."""
    cleaned = clean_training_manifest(spark, root).withColumn("has_parch", T.at_least("parch", 1))
    return pair_information(cleaned, ATTRIBUTES, "survived")


def _values(records: DataFrame, share: str) -> DataFrame:
    """Count of every value of every compared column: ``column_name``, ``word``, ``number`` and ``share``."""
    cleaned = records.withColumns({"deck": T.deck_group(T.deck_letter("cabin")), "title": T.title_of("name")})
    word = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("word"), F.lit(None).cast("double").alias("number"))
    number = lambda c: F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("word"), T.nan_to_null(F.col(c).cast("double")).alias("number"))
    return (cleaned.select(F.inline(F.array(*map(word, CATEGORIES), *map(number, NUMBERS))))
            .groupBy("column_name", "word", "number").agg(F.count(F.lit(1)).alias(share)))


def table_drift(train: DataFrame, score: DataFrame) -> DataFrame:
    """Missing shares of two tables and the distance between their known values, per column.

    Categories differ by half the sum of the differences between their shares; numbers by
    the largest difference between the shares of values up to any number. Both come
    from one count per value. Numbers are added up within whole numbers first, so no
    task orders all the values of a column."""
    counts = (_values(train, "t").join(_values(score, "s").withColumnsRenamed({"column_name": "c", "word": "w", "number": "x"}),
                                       (F.col("column_name") == F.col("c")) & F.col("word").eqNullSafe(F.col("w")) & F.col("number").eqNullSafe(F.col("x")), "full")
              .select(F.coalesce("column_name", "c").alias("column_name"), F.coalesce("word", "w").alias("word"), F.coalesce("number", "x").alias("number"),
                      F.coalesce("t", F.lit(0)).alias("t"), F.coalesce("s", F.lit(0)).alias("s")))
    missing = F.col("word").isNull() & F.col("number").isNull()
    known = lambda c: F.sum(F.when(missing, 0).otherwise(F.col(c)))
    totals = counts.groupBy("column_name").agg(F.sum("t").alias("all_t"), F.sum("s").alias("all_s"), known("t").alias("known_t"), known("s").alias("known_s"))
    shares = (counts.where(~missing).join(totals, "column_name").withColumn("whole", F.floor("number"))
              .withColumn("apart", F.try_divide("t", "known_t") - F.try_divide("s", "known_s")))
    words = shares.where("word is not null").groupBy("column_name").agg((F.sum(F.abs("apart")) / 2).alias("distance"))
    numbers = shares.where("number is not null")
    before = Window.partitionBy("column_name").orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    steps = (numbers.groupBy("column_name", "whole").agg(F.sum("apart").alias("step"))
             .select("column_name", "whole", F.coalesce(F.sum("step").over(before), F.lit(0.0)).alias("before")))
    up_to = F.sum("apart").over(Window.partitionBy("column_name", "whole").orderBy("number").rowsBetween(Window.unboundedPreceding, 0))
    largest = (numbers.withColumn("up_to", up_to).join(steps, ["column_name", "whole"])
               .groupBy("column_name").agg(F.max(F.abs(F.col("before") + F.col("up_to"))).alias("distance")))
    names = train.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, CATEGORIES + NUMBERS))).alias("column_name"))
    share = lambda a, b: F.when(F.col(b) > 0, 1 - F.col(a) / F.col(b))
    both = (F.col("known_t") > 0) & (F.col("known_s") > 0)
    return (names.join(totals, "column_name", "left").join(words.union(largest), "column_name", "left")
            .select("column_name", share("known_t", "all_t").alias("train_missing"), share("known_s", "all_s").alias("score_missing"),
                    F.when(both, F.least("distance", F.lit(1.0))).alias("distance")))


def scoring_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the passengers to be scored differ from the labelled ones, per column."""
    return table_drift(current_train(spark, root), current_score(spark, root))
