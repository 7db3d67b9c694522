"""Family links between passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.plans import manifest as M
from tidemark.plans.cleaning import current_score, current_train


def spouse_sibling_split(spark: SparkSession, root: str) -> DataFrame:
    """Spouse of each passenger of both tables, and the siblings that are left of ``sibsp``.

    A married woman's entry carries her husband's name, so both have one match key.
    They are spouses if, among passengers with family aboard, she is the only married
    woman and he the only man with that key and ticket. One count per key and ticket
    shows that, so namesakes are never paired with each other."""
    columns = [M.KEY, "name", "sex", "sibsp", "ticket"]
    pool = (current_train(spark, root).select(F.lit("train").alias("source"), *columns)
            .unionByName(current_score(spark, root).select(F.lit("score").alias("source"), *columns)))
    woman = (F.col("sex") == "female") & (T.title_of("name") == "Mrs")
    man = F.col("sex") == "male"
    people = F.struct("source", M.KEY)
    couples = (pool.where((F.col("sibsp") >= 1) & (woman | man))
               .groupBy(T.match_key("name").alias("match_key"), "ticket")
               .agg(F.count_if(woman).alias("women"), F.count_if(man).alias("men"),
                    F.max(F.when(woman, people)).alias("wife"), F.max(F.when(man, people)).alias("husband"))
               .where("women = 1 and men = 1 and match_key is not null and ticket is not null"))
    spouses = couples.select(F.inline(F.array(
        F.struct("wife.source", f"wife.{M.KEY}", F.col(f"husband.{M.KEY}").alias("spouse_id")),
        F.struct("husband.source", f"husband.{M.KEY}", F.col(f"wife.{M.KEY}").alias("spouse_id")))))
    found = F.col("spouse_id").isNotNull().cast("int")
    return (pool.join(spouses, ["source", M.KEY], "left")
            .select("source", M.KEY, "spouse_id", found.alias("spouses"), (F.col("sibsp") - found).alias("siblings")))
