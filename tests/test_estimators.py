"""Learners as pipeline stages: selection inside folds, persistence, CSV scan."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidemark.models.estimators import (GaussianBayes, PenalizedLogistic, RandomFeatureKernel,
                                        selecting_pipeline)
from tidemark.sources.tables import read_table
from tidemark.tuning.validation import cross_validate


def _signal(spark, n=1200, seed=4):
    rng = np.random.RandomState(seed)
    y = rng.randint(0, 2, n)
    x = np.column_stack([rng.normal(size=n) + 1.5 * y, rng.normal(size=n), rng.normal(size=n) - y])
    rows = [(float(a), [float(v) for v in b], int(i % 5)) for i, (a, b) in enumerate(zip(y, x))]
    return spark.createDataFrame(rows, "label double, features array<double>, fold int")


def test_selecting_pipelines_beat_majority_in_cross_validation(spark):
    df = _signal(spark)
    for clf in (GaussianBayes(), PenalizedLogistic(C=1.0), RandomFeatureKernel(C=0.5)):
        pipe = selecting_pipeline(2, clf, ["a", "b", "c"])
        score, per = cross_validate(pipe, df)
        assert len(per) == 5 and score > 0.75


def test_pipeline_round_trip(spark, tmp_path):
    df = _signal(spark)
    model = selecting_pipeline(2, PenalizedLogistic(), ["a", "b", "c"]).fit(df)
    path = str(tmp_path / "pipe")
    model.save(path)
    again = PipelineModel.load(path)
    a = model.transform(df).select("prediction").collect()
    b = again.transform(df).select("prediction").collect()
    assert a == b


def test_csv_scan_reads_doubled_quotes(spark, tmp_path):
    # Made-up CSV text with a quoted comma and doubled quotes, CRLF line ends.
    path = tmp_path / "people.csv"
    path.write_bytes(b'Id,Name,Age\r\n1,"Doe, Mrs. Al (Bo"")""",14.9\r\n2,Roe,\r\n')
    df = read_table(spark, str(path), "Id BIGINT, Name STRING, Age DOUBLE")
    rows = {r["Id"]: r for r in df.collect()}
    assert rows[1]["Name"] == 'Doe, Mrs. Al (Bo")"' and rows[1]["Age"] == 14.9
    assert rows[2]["Age"] is None
    assert df.where(F.col("Name").isNull()).count() == 0
