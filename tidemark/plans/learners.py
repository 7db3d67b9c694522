"""Model queries: closed-form and Newton-fitted learners, their cross-validation
and their parameter sweeps on the passenger features.

Feature rows are materialised once per query so that every pass of a learner
reads Parquet rather than recomputing the cleaning plan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.models import bayes, kernel, logistic
from tidemark.models.foldstats import fold_class_moments, pool, top_k
from tidemark.operators.splits import stratified_folds
from tidemark.plans import features as Fe
from tidemark.plans import manifest as M
from tidemark.plans.splits import SPLIT_SEED, with_holdout
from tidemark.session import work_path
from tidemark.sources.tables import materialize

MODEL_SEED = 7112016
FOLDS = 10
BAYES_KS = list(range(10, 29))
LOGIT_KS = list(range(10, 29))
SVM_KS = list(range(10, 43))
SVM_CS = [0.1, 0.2, 0.3, 0.4, 0.5]
SVM_K, SVM_C = 22, 0.5
SWEEP_TOL = 1e-8


def feature_rows(spark: SparkSession, root: str, crossed: bool) -> DataFrame:
    """Assembled labelled features with the hold-out flag, materialised."""
    names = Fe.CROSSED_FEATURES if crossed else Fe.BASE_FEATURES
    cleaned, _ = Fe.cleaned_tables(spark, root)
    rows = with_holdout(Fe.assembled(cleaned, Fe.zscore_model(cleaned), names))
    return materialize(rows, work_path(spark, "feature_rows", fresh=True))


def training_folds(rows: DataFrame, k: int = FOLDS, seed: int | None = SPLIT_SEED) -> DataFrame:
    part = rows.where(~F.col("in_holdout"))
    folded = stratified_folds(part, M.KEY, "label", k, seed=seed)
    return materialize(folded, work_path(rows.sparkSession, "folded_rows", fresh=True))


def _choose_first_best(rows: list[dict], score: str = "cv_accuracy") -> list[dict]:
    best = max((round(r[score], 12) for r in rows if r[score] is not None), default=None)
    done = False
    for r in rows:
        r["chosen"] = (not done) and best is not None and r[score] is not None \
            and round(r[score], 12) == best
        done = done or r["chosen"]
    return rows


# --- naive Bayes -------------------------------------------------------------------

def gaussian_naive_bayes_fit(spark: SparkSession, root: str) -> DataFrame:
    cleaned, _ = Fe.cleaned_tables(spark, root)
    rows = Fe.assembled(cleaned, Fe.zscore_model(cleaned), Fe.BASE_FEATURES)
    return bayes.bayes_parameters(rows, "features", "label", Fe.BASE_FEATURES)


def naive_bayes_cv_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per ordered stratified fold: n, correct and accuracy of naive Bayes on all
    28 base features fitted on the other folds, plus the mean over folds."""
    rows = feature_rows(spark, root, crossed=False)
    folded = materialize(stratified_folds(rows, M.KEY, "label", FOLDS),
                         work_path(spark, "folded_rows", fresh=True))
    width = len(Fe.BASE_FEATURES)
    moments = fold_class_moments(folded, "features", "label", "fold", width)
    counts = bayes.sweep_counts(folded, moments, [width], "features", "label", "fold")
    out = [(int(f), n, c, c / n if n else None) for (k, f), (n, c) in sorted(counts.items(), key=lambda t: t[0][1])]
    accs = [a for *_, a in out if a is not None]
    cv = sum(accs) / len(accs) if accs else None
    return spark.createDataFrame([(f, n, c, a, cv) for f, n, c, a in out],
                                 "fold int, n bigint, correct bigint, accuracy double, cv_accuracy double")


def bayes_sweep(folded: DataFrame, ks=BAYES_KS) -> list[dict]:
    width = len(Fe.BASE_FEATURES)
    moments = fold_class_moments(folded, "features", "label", "fold", width)
    counts = bayes.sweep_counts(folded, moments, ks, "features", "label", "fold")
    return sweep_rows(counts, ks, moments.folds)


def sweep_rows(counts: dict, ks, folds) -> list[dict]:
    rows = []
    for k in ks:
        accs = [c / n for (n, c) in (counts[(k, f)] for f in folds) if n]
        rows.append({"k": k, "cv_accuracy": sum(accs) / len(accs) if accs else None})
    return _choose_first_best(rows)


def _sweep_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([(r["k"], r["cv_accuracy"], r["chosen"]) for r in rows],
                                 "k int, cv_accuracy double, chosen boolean")


def _record(spark: SparkSession, name: str, trials: DataFrame, model) -> None:
    """Write a sweep's trials and its refitted model to the work folder."""
    base = work_path(spark, "sweeps", name, fresh=True)
    trials.write.mode("errorifexists").parquet(base + "/trials")
    model.save(base + "/model")


def naive_bayes_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """k = 10..28 by shuffled 10-fold CV; the chosen k is refitted on the whole
    training part and saved with the trials."""
    rows_all = feature_rows(spark, root, crossed=False)
    folded = training_folds(rows_all)
    rows = bayes_sweep(folded)
    k = next(r["k"] for r in rows if r["chosen"])
    whole = pool(fold_class_moments(rows_all.where(~F.col("in_holdout")), "features", "label", None,
                                    len(Fe.BASE_FEATURES)))
    out = _sweep_frame(spark, rows)
    _record(spark, "naive_bayes", out, bayes.model_from_pooled(whole, top_k(whole, k)))
    return out


# --- logistic regression ------------------------------------------------------------

def logistic_regression_fit(spark: SparkSession, root: str, C: float = 1.0) -> DataFrame:
    """Exact L2 logistic coefficients (intercept penalised) on all labelled rows."""
    rows = feature_rows(spark, root, crossed=True)
    width = len(Fe.CROSSED_FEATURES)
    (theta,) = logistic.fit_batch(rows, [logistic.Spec(None, list(range(width)), C)])
    names = Fe.CROSSED_FEATURES + ["intercept"]
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, theta)],
                                 "feature string, coefficient double")


def logistic_sweep(folded: DataFrame, ks, C: float = 1.0) -> dict:
    width = len(Fe.CROSSED_FEATURES)
    moments = fold_class_moments(folded, "features", "label", "fold", width)
    specs = [logistic.Spec(f, top_k(pool(moments, exclude=f), k), C)
             for k in ks for f in moments.folds]
    # Fold models only need their held-out labels: a looser tolerance stops
    # Newton a few passes earlier without changing any prediction in practice.
    thetas = logistic.fit_batch(folded, specs, fold_col="fold", tol=SWEEP_TOL)
    acc = logistic.batch_accuracy(folded, specs, thetas, "features", "label", "fold")
    counts = {(k, s.fold): a for s, a, k in zip(specs, acc, [k for k in ks for _ in moments.folds])}
    return {"counts": counts, "folds": moments.folds}


def logistic_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """k = 10..28 by shuffled 10-fold CV with selection inside each fold; the
    chosen k is refitted on the whole training part and saved with the trials."""
    rows_all = feature_rows(spark, root, crossed=True)
    folded = training_folds(rows_all)
    res = logistic_sweep(folded, LOGIT_KS)
    rows = sweep_rows(res["counts"], LOGIT_KS, res["folds"])
    k = next(r["k"] for r in rows if r["chosen"])
    part = rows_all.where(~F.col("in_holdout"))
    positions = top_k(pool(fold_class_moments(part, "features", "label", None,
                                              len(Fe.CROSSED_FEATURES))), k)
    (theta,) = logistic.fit_batch(part, [logistic.Spec(None, positions, 1.0)])
    out = _sweep_frame(spark, rows)
    _record(spark, "logistic", out, logistic.model_of(theta, positions))
    return out


def select_then_classify_cv(spark: SparkSession, root: str, k: int = 22) -> DataFrame:
    """Per shuffled fold: selection and logistic model fitted on the other folds."""
    folded = training_folds(feature_rows(spark, root, crossed=True))
    res = logistic_sweep(folded, [k])
    out = [(int(f), n, c, c / n if n else None) for (kk, f), (n, c) in res["counts"].items()]
    return spark.createDataFrame(sorted(out), "fold int, n bigint, correct bigint, accuracy double")


# --- kernel SVM ---------------------------------------------------------------------

def kernel_fit_predict(train: DataFrame, score: DataFrame, k: int = SVM_K, C: float = SVM_C,
                       seed: int = MODEL_SEED):
    """Fit the kernel classifier on ``train`` and return it with its predictions for ``score``."""
    model = kernel_fit(train, k, C, seed)
    return model, model.transform(score)


def kernel_fit(train: DataFrame, k: int = SVM_K, C: float = SVM_C, seed: int = MODEL_SEED):
    """Kernel classifier on the top-k ANOVA features of ``train``, fitted there."""
    width = len(Fe.CROSSED_FEATURES)
    moments = fold_class_moments(train, "features", "label", None, width)
    positions = top_k(pool(moments), k)
    spec = kernel.KernelSpec(None, positions, [C])
    (thetas,) = kernel.fit_batch(train, [spec], width, seed)
    return kernel.model_of(thetas[0], positions, width, kernel.DEFAULT_COMPONENTS, seed,
                           spec.gamma_value())


def kernel_svm_fit(spark: SparkSession, root: str) -> DataFrame:
    rows = feature_rows(spark, root, crossed=True)
    _, pred = kernel_fit_predict(rows.where(~F.col("in_holdout")), rows.where(F.col("in_holdout")))
    return pred.select(M.KEY, F.col("prediction").cast("int").alias("prediction"))


def svm_grid(folded: DataFrame, ks=SVM_KS, Cs=SVM_CS, seed: int = MODEL_SEED) -> list[dict]:
    """Cross-validated accuracy of every (k, C); k outer, C inner; first best chosen."""
    width = len(Fe.CROSSED_FEATURES)
    moments = fold_class_moments(folded, "features", "label", "fold", width)
    specs = [kernel.KernelSpec(f, top_k(pool(moments, exclude=f), k), list(Cs))
             for k in ks for f in moments.folds]
    thetas = kernel.fit_batch(folded, specs, width, seed, fold_col="fold")
    acc = kernel.batch_accuracy(folded, specs, thetas, width, seed, fold_col="fold")
    per = {}
    for s, a in zip(specs, acc):
        k = len(s.positions)
        for c, (n, corr) in zip(Cs, a):
            if n:
                per.setdefault((k, c), []).append(corr / n)
    rows = [{"k": k, "C": c, "cv_accuracy": (sum(per[(k, c)]) / len(per[(k, c)]))
             if per.get((k, c)) else None} for k in ks for c in Cs]
    return _choose_first_best(rows)


def svm_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """The 165-point (k, C) grid by shuffled 10-fold CV; the chosen point is
    refitted on the whole training part and saved with the trials."""
    rows_all = feature_rows(spark, root, crossed=True)
    folded = training_folds(rows_all)
    rows = svm_grid(folded)
    best = next(r for r in rows if r["chosen"])
    out = spark.createDataFrame([(i, r["k"], r["C"], r["cv_accuracy"], r["chosen"]) for i, r in enumerate(rows, 1)],
                                "position int, k int, c double, cv_accuracy double, chosen boolean")
    _record(spark, "kernel", out, kernel_fit(rows_all.where(~F.col("in_holdout")), best["k"], best["C"]))
    return out
