"""Cross-validated accuracy of any ``pyspark.ml`` estimator over a fold column."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.tuning.parallel import parallel_map


def cross_validate(estimator: Estimator, df: DataFrame, fold_col: str = "fold",
                   label_col: str = "label", prediction_col: str = "prediction",
                   parallelism: int = 4) -> tuple[float | None, list[tuple]]:
    """Refit the whole estimator (pipeline included) on all folds but one and
    score the held-out fold; returns the unweighted mean of fold accuracies and
    ``(fold, n, correct)`` per fold. Folds are fitted concurrently."""
    folds = sorted(r[0] for r in df.select(fold_col).distinct().collect())

    def one(fold):
        model = estimator.fit(df.where(F.col(fold_col) != fold))
        scored = model.transform(df.where(F.col(fold_col) == fold))
        row = scored.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col(prediction_col) == F.col(label_col)).alias("c")).first()
        return fold, row["n"], row["c"]

    per = parallel_map(one, folds, parallelism)
    accs = [c / n for _, n, c in per if n]
    return (sum(accs) / len(accs) if accs else None), per
