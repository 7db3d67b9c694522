"""Random forests whose trees grow in parallel Spark tasks, each on its own bootstrap sample.

The rows of a fit are binned in Spark and sent to every executor at one byte a
feature. Above ``MAX_FIT_ROWS`` trees grow on a sample chosen by a hash of the key, which
bounds that broadcast, the memory of a task and the size of a tree. The other rows stay
in a Spark table, and every tree scores them there.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.models.grower import BINS, Tree, cut_back, grow, packed, tree_value, unpacked
from tidemark.session import work_path
from tidemark.sources.tables import materialize

MAX_FIT_ROWS = 200_000
TREES_PER_TASK = 10
ROWS_PER_BLOCK = 65_536
#: Limits that cut a grown tree back, so that one forest scores all their values.
CUTS = ("max_depth", "min_split", "max_leaves")


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin of every value: the number of its feature's edges below it."""
    return np.column_stack([np.searchsorted(e, features[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)


@dataclass
class FitRows:
    """Binned rows of a fit, in key order; ``rest`` has the rows outside the sample, if one was drawn."""
    spark: SparkSession
    edges: list
    bins: np.ndarray
    label: np.ndarray
    rest: DataFrame | None = None


def fit_rows(df: DataFrame, key: str, label: str = "label", max_rows: int = MAX_FIT_ROWS) -> FitRows:
    """Bin the array column ``features``, with edges at quantiles over all rows."""
    width, n = df.agg(F.max(F.size("features")), F.count(F.lit(1))).first()
    if not n:
        raise ValueError("no rows to fit a forest on")
    probs = [i / BINS for i in range(1, BINS)]
    found = df.agg(*[F.percentile_approx(F.col("features")[i], probs, 1000).alias(f"e{i}") for i in range(width)]).first()
    edges = [np.unique(np.array(e, float)) for e in found]
    kind = dict(df.dtypes)[key]

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                bins = to_bins(np.stack(frame["features"]), edges)
                yield pd.DataFrame({"key": frame["key"], "label": frame["label"], "bins": [b.tobytes() for b in bins]})

    table = (df.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"), "features")
             .mapInPandas(binned, f"key {kind}, label double, bins binary"))
    rest = None
    if n > max_rows:
        table = materialize(table, work_path(df.sparkSession, "forest_rows", fresh=True))
        drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(max_rows / n * (1 << 30))
        table, rest = table.where(drawn), table.where(~drawn).select("label", "bins")
    rows = table.toPandas().sort_values(["key", "bins"])
    bins = np.frombuffer(b"".join(rows["bins"]), np.uint8).reshape(-1, width)
    return FitRows(df.sparkSession, edges, bins, rows["label"].to_numpy(), rest)


def _grown(bins: np.ndarray, label: np.ndarray, p: dict, seed: int, number: int) -> tuple[Tree, np.ndarray, np.ndarray]:
    """Tree ``number`` of a forest, the leaf of every row, and how often the tree's sample holds the row."""
    rng = np.random.default_rng([seed, number])
    n, width = bins.shape
    times = np.bincount(rng.integers(0, n, n), minlength=n).astype(float)
    features = {"sqrt": int(math.sqrt(width)), "log2": int(math.log2(width))}.get(p.get("max_features") or "all", width)
    # A tree of a few leaves is never deeper than their number.
    depths = [d for d in (p.get("max_depth"), (p.get("max_leaves") or 0) - 1) if d and d > 0]
    tree, at = grow(bins, label, times, rng, p.get("criterion", "gini"), max(1, features), min(depths, default=None),
                    max(2, p.get("min_split") or 2), max(1.0, (p.get("min_leaf_fraction") or 0.0) * n))
    return tree, at, times


def out_of_bag(rows: FitRows, settings: Sequence[tuple[dict, Sequence[dict]]], trees: int, seed: int) -> pd.DataFrame:
    """Out-of-bag accuracy of forests: ``setting, variant, trees, rows_scored, oob_accuracy``.

    Each setting is the parameters that its trees grow with and the limits (of
    ``CUTS``) that they are cut back to, one variant each. There is a line for every
    ``TREES_PER_TASK`` trees, over all trees so far. A row is scored by the average
    probability of the trees whose sample left it out, which are all trees for rows
    outside the fit's sample; a row that every tree has seen is not scored.
    """
    shared = rows.spark.sparkContext.broadcast((rows.bins, rows.label))
    tasks = math.ceil(trees / TREES_PER_TASK)
    settings = [(dict(p), [dict(c) for c in cuts]) for p, cuts in settings]
    partial = rows.rest is not None
    names = ["setting", "variant", "start", "part", "sums", "counts", *(["tree", "feature", "cut", "left", "value"] if partial else [])]
    no_tree = (-1, b"", b"", b"", b"") if partial else ()

    def votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, label = shared.value
        for task in (int(i) for frame in frames for i in frame["id"]):
            setting, part = divmod(task, tasks)
            p, cuts = settings[setting]
            sums, count = np.zeros((len(cuts), len(label)), np.float32), np.zeros(len(label), np.float32)
            for number in range(part * TREES_PER_TASK, min(trees, (part + 1) * TREES_PER_TASK)):
                tree, at, times = _grown(bins, label, p, seed, number)
                out = np.flatnonzero(times == 0)
                count[out] += 1
                for i, limits in enumerate(cuts):
                    ends = cut_back(tree, **limits)
                    end = ends[at[out]]
                    sums[i, out] += tree.total[end] / tree.weight[end]
                    if partial:
                        yield pd.DataFrame([(setting, i, -1, part, b"", b"", number, *packed(tree, ends, tree.total / tree.weight))], columns=names)
            for start in range(0, len(label), ROWS_PER_BLOCK):
                block = slice(start, start + ROWS_PER_BLOCK)
                yield pd.DataFrame([(setting, i, start, part, s[block].tobytes(), count[block].tobytes(), *no_tree)
                                    for i, s in enumerate(sums)], columns=names)

    def scored(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        start = int(group["start"].iloc[0])
        label = shared.value[1][start:start + ROWS_PER_BLOCK]
        total, count, out = np.zeros(len(label)), np.zeros(len(label)), []
        for line in group.itertuples():
            total += np.frombuffer(line.sums, np.float32)
            count += np.frombuffer(line.counts, np.float32)
            seen = count > 0
            right = (total[seen] / count[seen] > 0.5) == (label[seen] > 0.5)
            out.append((line.setting, line.variant, min(trees, (line.part + 1) * TREES_PER_TASK), int(seen.sum()), int(right.sum())))
        return pd.DataFrame(out, columns=["setting", "variant", "trees", "n", "correct"])

    n_tasks = tasks * len(settings)
    voted = rows.spark.range(0, n_tasks, 1, n_tasks).mapInPandas(
        votes, "setting int, variant int, start long, part int, sums binary, counts binary" + (f", {TREE_SCHEMA}" if partial else ""))
    if partial:
        voted = materialize(voted, work_path(rows.spark, "forest_votes", fresh=True))
    counts = (voted.where("start >= 0").select("setting", "variant", "start", "part", "sums", "counts")
              .groupBy("setting", "variant", "start").applyInPandas(scored, "setting int, variant int, trees int, n long, correct long")
              .groupBy("setting", "variant", "trees").agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))
              .toPandas())
    if partial:
        counts = pd.concat([counts, *(
            _score_rest(rows.rest, trees_of(voted.where((F.col("start") < 0) & (F.col("setting") == s) & (F.col("variant") == v))
                                          .select("tree", "feature", "cut", "left", "value"))).assign(setting=s, variant=v)
            for s, (_, cuts) in enumerate(settings) for v in range(len(cuts)))])
    found = counts.groupby(["setting", "variant", "trees"], as_index=False)[["n", "correct"]].sum()
    return found.assign(rows_scored=found["n"], oob_accuracy=found["correct"] / found["n"]).drop(columns=["n", "correct"])


def _score_rest(rest: DataFrame, trees: list) -> pd.DataFrame:
    """Rows and right answers after every ``TREES_PER_TASK`` trees: ``trees, n, correct``."""
    shared = rest.sparkSession.sparkContext.broadcast(trees)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            bins = np.frombuffer(b"".join(frame["bins"]), np.uint8).reshape(len(frame), -1)
            label, total, out = frame["label"].to_numpy() > 0.5, np.zeros(len(frame)), []
            for i, tree in enumerate(shared.value, 1):
                total += tree_value(tree, bins)
                if i % TREES_PER_TASK == 0 or i == len(shared.value):
                    out.append((i, len(frame), int(((total / i > 0.5) == label).sum())))
            yield pd.DataFrame(out, columns=["trees", "n", "correct"])

    found = (rest.mapInPandas(scored, "trees int, n long, correct long")
             .groupBy("trees").agg(F.sum("n").alias("n"), F.sum("correct").alias("correct")).toPandas())
    shared.unpersist()
    return found


def limits_of(p: dict) -> dict:
    return {name: p[name] for name in CUTS if p.get(name) is not None}


def forest_scorer(rows: FitRows, seed: int):
    """Out-of-bag accuracies of all values of one parameter, in one Spark job."""
    def score(params: dict, param: str, values: list) -> list:
        if param == "trees":
            found = out_of_bag(rows, [(params, [limits_of(params)])], max(values), seed).set_index("trees")
            return [float(found.loc[v, "oob_accuracy"]) for v in values]
        if param in CUTS:
            loosest = {"max_depth": max, "min_split": min, "max_leaves": max}[param](values)
            settings = [({**params, param: loosest}, [limits_of({**params, param: v}) for v in values])]
        else:
            settings = [({**params, param: v}, [limits_of(params)]) for v in values]
        found = out_of_bag(rows, settings, params["trees"], seed)
        return [float(x) for x in found[found["trees"] == params["trees"]]["oob_accuracy"]]
    return score


@dataclass
class ForestModel:
    """Trees as arrays of feature, cut, left child and probability."""
    edges: list
    trees: list

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of label 1 and ``prediction``, 1.0 where it is above one half."""
        return df.withColumn("probability", self.total(df.sparkSession) / len(self.trees)).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("double"))

    def total(self, spark: SparkSession) -> Column:
        """Sum of all trees' values for the column ``features``."""
        shared = spark.sparkContext.broadcast((self.edges, self.trees))

        @F.pandas_udf("double")
        def summed(features: pd.Series) -> pd.Series:
            edges, trees = shared.value
            if not len(features):
                return pd.Series([], dtype=float)
            bins, total = to_bins(np.stack(features), edges), np.zeros(len(features))
            for tree in trees:
                total += tree_value(tree, bins)
            return pd.Series(total)

        return summed("features")

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(i, [float(x) for x in e]) for i, e in enumerate(self.edges)], "feature int, edges array<double>") \
            .coalesce(1).write.parquet(os.path.join(path, "edges"))
        spark.createDataFrame([(i, *(x.tobytes() for x in tree)) for i, tree in enumerate(self.trees)], TREE_SCHEMA) \
            .write.parquet(os.path.join(path, "trees"))

    @classmethod
    def load(cls, path: str) -> "ForestModel":
        spark = SparkSession.getActiveSession()
        edges = spark.read.parquet(os.path.join(path, "edges")).orderBy("feature").collect()
        return cls([np.array(r["edges"]) for r in edges], trees_of(spark.read.parquet(os.path.join(path, "trees"))))


TREE_SCHEMA = "tree int, feature binary, cut binary, left binary, value binary"


def trees_of(table: DataFrame) -> list:
    return [unpacked(r[1:]) for r in table.orderBy("tree").collect()]


def fit_forest(rows: FitRows, p: dict, seed: int) -> ForestModel:
    shared = rows.spark.sparkContext.broadcast((rows.bins, rows.label))
    p = dict(p)

    def fitted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number in (int(i) for frame in frames for i in frame["id"]):
            tree, _, _ = _grown(*shared.value, p, seed, number)
            yield pd.DataFrame([(number, *packed(tree, cut_back(tree, **limits_of(p)), tree.total / tree.weight))],
                               columns=["tree", "feature", "cut", "left", "value"])

    trees = int(p["trees"])
    return ForestModel(rows.edges, trees_of(rows.spark.range(0, trees, 1, min(trees, 200)).mapInPandas(fitted, TREE_SCHEMA)))
