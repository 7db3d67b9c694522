"""Rules at their edges, on small rows made up for the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators.fitted import GroupMeanImputer, GroupMeanImputerModel, RareLevelGrouper, RareLevelGrouperModel
from tidemark.operators.ordinal import add_ordinal
from tidemark.operators.profiling import exact_quantiles
from tidemark.plans.reports import with_broken_rules
from tidemark.sources.arrivals import parse_lines


def test_saved_stages_keep_statistics_above_the_cap(spark, tmp_path):
    df = spark.range(600).select((F.col("id") % 100).alias("g"), F.when(F.col("id") >= 100, F.col("id") * 1.0).alias("v"),
                                 (F.col("id") % 50).cast("string").alias("level"))
    model = GroupMeanImputer(inputCol="v", outputCol="v", groupCols=["g"], maxGroups=10).fit(df)
    model.save(str(tmp_path / "means"))
    again = GroupMeanImputerModel.load(str(tmp_path / "means")).transform(df)
    assert again.where("v is null").count() == 0
    assert again.exceptAll(model.transform(df)).count() == 0
    grouper = RareLevelGrouper(inputCol="level", outputCol="level", minCount=5, maxLevels=10).fit(df)
    grouper.save(str(tmp_path / "levels"))
    assert RareLevelGrouperModel.load(str(tmp_path / "levels")).transform(df).where("level = 'Other'").count() == 0


def test_ordinals_agree_on_null_groups_and_ties(spark):
    df = spark.range(1000).select("id", F.when(F.col("id") % 2 == 0, F.lit("a")).alias("g"), (F.col("id") % 3).alias("x"))
    def run(rows_per_bucket):
        out = add_ordinal(df, [F.col("x"), F.col("id")], F.col("x"), ["g"], rows_per_bucket=rows_per_bucket)
        return {r.id: r.ordinal for r in out.collect()}
    assert len(run(100)) == 1000 and run(100) == run(10_000)


def test_quantiles_with_mostly_equal_values(spark):
    values = [0.0] * 60 + [float(x) for x in range(1, 41)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_quantiles(df, ["v"], (0.25, 0.5, 0.75))["v"] == [0.0, 0.0, 15.25]


def test_long_quoted_fields_parse(spark):
    name = "x" * 100_000
    quoted = '""' * 20_000
    lines = [(f'1,3,"{name}",male,,0,0,T,7.5,,S',), (f'2,3,"{quoted}",male,,0,0,T,7.5,,S',)]
    df = spark.createDataFrame(lines, "line string").select(F.lit("f").alias("file_name"), F.lit(1).alias("line_no"), "line")
    rows = {r.passenger_id: r for r in parse_lines(df).collect()}
    assert rows[1].status == rows[2].status == "ok"
    assert rows[1].name == name and rows[2].name == '"' * 20_000


def test_each_domain_rule(spark):
    early, late = datetime(2026, 3, 1), datetime(2026, 3, 2)
    good = (1, "Doe, Mr. Jo", "male", 30.0, 7.5, "S", 1, early, late)
    bad = (None, "Doe Mr Jo", "Male", 121.0, -1.0, "s", 2, late, early)
    rows = spark.createDataFrame([good, bad, (3, "Doe, Ms. Al", "female", None, None, None, 0, early, early)],
                                 "pclass int, name string, sex string, age double, fare double, embarked string, "
                                 "survived int, recorded_at timestamp, loaded_at timestamp")
    found = [r.broken_rules for r in with_broken_rules(rows).collect()]
    assert found == [[], ["pclass_domain", "sex_domain", "age_value", "fare_value", "port_domain", "label_domain",
                          "name_form", "load_order"], []]
