"""The code paths meant for large tables, forced on small ones: hot-key
splitting, bucketed ordinals and tree-reduced partial sums."""

from __future__ import annotations

from hashlib import md5

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.models.partials import sum_partials
from tidemark.operators.groups import attach_by_key, key_counts
from tidemark.operators.ordinal import add_ordinal
from tidemark.operators.splits import holdout, stratified_folds
from tidemark.plans import manifest as M


def test_hot_keys_split_out_give_the_same_counts(spark):
    # Made-up keys: one key holds a third of the rows.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 50}" if i % 7 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, key string")
    counts = key_counts(df, ["key"], "n")
    split = attach_by_key(df, counts, ["key"], "n", max_hot=10, min_hot_rows=1)
    plain = df.join(counts, "key", "left")
    assert split.count() == df.count()
    assert split.exceptAll(plain).count() == 0
    assert split.where(F.col("key") == "hot").select("n").distinct().collect()[0][0] == 1000


def test_bucketed_ordinal_equals_single_window(spark):
    df = spark.range(5000).withColumn("g", F.col("id") % 3).withColumn(
        "v", (F.col("id") * 7919) % 1000)
    order = [F.col("v"), F.col("id")]
    bucketed = add_ordinal(df, order, F.col("v"), partition_cols=["g"], out_col="o",
                           rows_per_bucket=97)
    direct = df.withColumn("o", (F.row_number().over(
        Window.partitionBy("g").orderBy(*order)) - 1).cast("bigint"))
    assert bucketed.select("id", "o").exceptAll(direct.select("id", "o")).count() == 0


def test_folds_do_not_depend_on_bucketing(spark):
    df = spark.range(3000).withColumn("label", (F.col("id") % 5 == 0).cast("double"))
    small = stratified_folds(df, "id", "label", 10, seed=3)
    assert small.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("d")).where("d > 1").count() == 0


def test_tree_reduction_of_partials(spark):
    df = spark.range(10000).repartition(40).withColumn("x", F.col("id").cast("double"))

    def fn(pdf):
        x = pdf["x"].to_numpy()
        return np.array([len(x), x.sum()])

    total = sum_partials(df, fn, 2, fanout=3)
    assert total[0] == 10000 and total[1] == sum(range(10000))


def test_long_partial_sums_reach_the_driver_as_one_vector(spark, monkeypatch):
    df = spark.range(200).repartition(6)
    received = []
    collect = type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: received.append(collect(self)) or received[-1])
    total = sum_partials(df, lambda batch: np.arange(400_000) * float(len(batch["id"])), 400_000)
    assert np.array_equal(total, 200.0 * np.arange(400_000))
    assert sum(len(row["v"]) for row in received[-1]) == 8 * 400_000


def test_imputer_with_many_groups_joins_the_same_means(spark):
    from tidemark.operators.fitted import GroupMeanImputer
    # Made-up rows: 200 groups, every seventh value missing.
    rows = [(i, i % 200, None if i % 7 == 0 else float(i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, g int, x double")
    model = GroupMeanImputer(inputCol="x", outputCol="y", groupCols=["g"], filledCol="f").fit(df)
    out = {r["id"]: (r["y"], r["f"]) for r in model.transform(df).collect()}
    means = {g: np.mean([float(i) for i in range(4000) if i % 200 == g and i % 7]) for g in range(200)}
    for i in range(4000):
        y, filled = out[i]
        if i % 7 == 0:
            assert filled and abs(y - means[i % 200]) < 1e-9
        else:
            assert not filled and y == float(i)


def test_exact_quantiles_with_buckets_match_numpy(spark):
    from tidemark.operators import profiling
    rng = np.random.RandomState(8)
    vals = rng.normal(size=3001)
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in vals], "a double, b double")
    original = profiling.add_ordinal

    def small_buckets(*args, **kwargs):
        kwargs["rows_per_bucket"] = 200
        return original(*args, **kwargs)

    profiling.add_ordinal = small_buckets
    try:
        got = profiling.exact_quantiles(df, ["a", "b"])
    finally:
        profiling.add_ordinal = original
    for col, data in (("a", vals), ("b", vals * 2)):
        assert np.allclose(got[col], np.quantile(data, [0.25, 0.5, 0.75]), rtol=0, atol=1e-12)


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_holdout_flags_the_smallest_hashes_and_moves_no_rows(spark):
    ids = [*range(300), None, 7]
    df = spark.createDataFrame([(i, "x") for i in ids], "id long, other string")
    found = holdout(df, "id", 0.1, seed=3)
    plan = optimized(found)
    assert "Window" not in plan and "Join" not in plan
    order = sorted(ids, key=lambda i: (-1, -1) if i is None else (int(md5(f"3:{i}".encode()).hexdigest()[:15], 16), i))
    key = lambda i: -1 if i is None else i
    assert sorted((r["id"] for r in found.where("in_holdout").collect()), key=key) == sorted(order[:31], key=key)


def test_holdout_flags_the_exact_number_among_equal_keys(spark):
    df = spark.createDataFrame([(5,)] * 20 + [(None,)] * 3, "id long")
    assert holdout(df, "id", 0.5).where("in_holdout").count() == 12
    assert holdout(df, "id", 0.05).where("in_holdout and id is null").count() == 2
    assert holdout(df.limit(0), "id").count() == 0


def test_ordinals_of_a_few_groups_need_no_second_shuffle(spark):
    df = spark.range(1000).select("id", (F.col("id") % 2).alias("label"))
    ranked = add_ordinal(df, [F.col("id")], F.col("id"), ["label"], rows=1000, rows_per_bucket=100)
    assert "strategy=broadcast" in optimized(ranked)
    assert ranked.where("ordinal <> id div 2").count() == 0


def test_each_title_pattern_is_matched_once_a_row(spark):
    rows = spark.createDataFrame([("Doe, Mrs. Al (Bo C.)", "male", "C1", 0)], "name string, sex string, cabin string, parch int")
    titled = M.PassengerDerivations().transform(rows).select("title_norm")
    assert optimized(titled).count("Mrs\\. .*") == 1
    assert titled.first()[0] == "Mrs"
