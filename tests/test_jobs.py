"""Learner jobs and fits: holdout quality against the majority class, out-of-bag
behaviour on unrelated labels, and boosted trees."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.models.forests import ForestModel, fit_forest, fit_rows, out_of_bag
from tidemark.operators.splits import seeded_hash
from tidemark.plans import trees
from tidemark.plans.cleaning import current_train
from tidemark.plans.splits import with_holdout


def _holdout_quality(spark, root, preds):
    labels = with_holdout(current_train(spark, root).select("passenger_id", "survived")) \
        .where("in_holdout")
    got = preds.where(F.col("split") == "holdout").join(labels, "passenger_id")
    stats = got.agg(F.avg((F.col("prediction") == F.col("survived")).cast("double")).alias("acc"),
                    F.avg("survived").alias("rate"), F.count(F.lit(1)).alias("n")).first()
    return stats["acc"], max(stats["rate"], 1 - stats["rate"]), stats["n"], labels.count()


@pytest.mark.parametrize("query", [trees.boosted_trees_deviance, trees.boosted_trees_exponential])
def test_boosted_trees_beat_the_majority_on_the_holdout(spark, data_dir, query):
    root = os.path.join(data_dir, "sf0.01")
    acc, majority, n, expected = _holdout_quality(spark, root, query(spark, root).withColumn("split", F.lit("holdout")))
    assert n == expected and acc >= majority + 0.05


def test_out_of_bag_on_unrelated_labels_stays_near_majority(spark, small_root):
    train, _ = trees.split_rows(spark, small_root)
    noise = train.withColumn("label", (seeded_hash("passenger_id", 99) % 2).cast("double"))
    oob = out_of_bag(fit_rows(noise, "passenger_id"), [(trees.FOREST_BASE, [{}])], 40, 7112016).iloc[-1]
    rate = noise.agg(F.avg("label")).first()[0]
    assert oob["rows_scored"] <= noise.count()
    assert abs(oob["oob_accuracy"] - max(rate, 1 - rate)) <= 0.05


def test_forest_on_a_sample_is_scored_on_every_row(spark, small_root):
    train, _ = trees.split_rows(spark, small_root)
    train = train.cache()
    n, most = train.count(), 400
    assert n > 2 * most
    rows = fit_rows(train, "passenger_id", max_rows=most)
    settings = [(trees.FOREST_BASE, [{}, {"max_depth": 3}])]
    found = out_of_bag(rows, settings, 25, 7112016)
    sampled = out_of_bag(replace(rows, rest=None), settings, 25, 7112016)
    assert list(found["trees"]) == [10, 20, 25] * 2 and found["rows_scored"].iloc[-1] == n
    rest = train.where(F.pmod(F.xxhash64("passenger_id"), F.lit(1 << 30)) >= int(most / n * (1 << 30)))
    for variant, limits in enumerate(settings[0][1]):
        model = fit_forest(rows, {**trees.FOREST_BASE, **limits, "trees": 25}, 7112016)
        right = model.transform(rest).where("prediction = label").count()
        whole, part = (x[x["variant"] == variant].iloc[-1] for x in (found, sampled))
        assert whole["rows_scored"] == part["rows_scored"] + rest.count()
        assert round(whole["oob_accuracy"] * whole["rows_scored"]) == right + round(part["oob_accuracy"] * part["rows_scored"])


def test_forest_keeps_its_leaf_limit_and_labels_alike_after_loading(spark, small_root, tmp_path):
    train, holdout = trees.split_rows(spark, small_root)
    params = {**trees.FOREST_BASE, "trees": 5, "max_depth": 4, "min_split": 40, "max_leaves": 6}
    model = fit_forest(fit_rows(train, "passenger_id"), params, 7112016)
    assert all(len(left) == 2 * 6 - 1 for _, _, left, _ in model.trees)
    model.save(str(tmp_path / "forest"))
    again = ForestModel.load(str(tmp_path / "forest"))
    pick = lambda m: sorted(map(tuple, m.transform(holdout).select("passenger_id", "probability").collect()))
    assert pick(model) == pick(again)


def test_forest_search_scores_the_whole_space_and_beats_the_majority(spark, small_root):
    train, _ = trees.split_rows(spark, small_root)
    _, trials = trees.forest_search(fit_rows(train, "passenger_id"))
    assert [sum(t["stage"] == s for t in trials) for s in range(1, 8)] == [20, 2, 3, 20, 20, 10, 9]
    rate = train.agg(F.avg("label")).first()[0]
    assert max(t["score"] for t in trials) >= max(rate, 1 - rate) + 0.05
