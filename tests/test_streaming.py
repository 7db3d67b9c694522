"""Streaming and incremental jobs: restarts, batch boundaries and exactly-once loads."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans.arrivals import parse_arrival_lines, read_lines
from tidemark.plans.cleaning import current_train
from tidemark.streaming.aggregates import stream_daily_boardings, utc_day
from tidemark.streaming.arrivals import ingest_files_once
from tidemark.streaming.upserts import incremental_manifest_upsert


def _landing_files(spark, root, landing, parts):
    """Split the labelled table by load time into ``parts`` files, in load order."""
    df = spark.read.parquet(os.path.join(root, "manifest_train.parquet"))
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy("loaded_at", "passenger_id")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(landing, f"part_{p:02d}")
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_upsert_survives_restart_and_matches_current(spark, small_root, tmp_path):
    staged = str(tmp_path / "staged")
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _landing_files(spark, small_root, staged, 4)
    state = str(tmp_path / "state")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), landing / f"{i:02d}_{f}")
        if i in (1, 3):
            out = incremental_manifest_upsert(spark, small_root, state_dir=state, source=str(landing),
                                              max_files_per_trigger=1)
    expected = current_train(spark, small_root)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_daily_boardings_equal_batch_figures(spark, small_root, tmp_path):
    out = stream_daily_boardings(spark, small_root, state_dir=str(tmp_path / "b"))
    raw = spark.read.parquet(os.path.join(small_root, "manifest_train.parquet")) \
        .dropDuplicates(["passenger_id", "recorded_at"])
    batch = raw.groupBy(utc_day("recorded_at").alias("day"), "embarked").agg(
        F.count(F.lit(1)).alias("records"), F.avg("survived").alias("survival_rate"))
    assert out.count() == batch.count()
    joined = out.join(batch, [out.day == batch.day, out.embarked.eqNullSafe(batch.embarked)])
    assert joined.where((out.records != batch.records)
                        | (F.abs(out.survival_rate - batch.survival_rate) > 1e-12)).count() == 0
    assert joined.count() == batch.count()


def test_arrival_files_load_exactly_once(spark, small_root, tmp_path):
    lines = read_lines(spark, small_root)
    state = str(tmp_path / "ingest")
    ingest_files_once(spark, lines, state, files_per_batch=2, max_batches=1)
    ingest_files_once(spark, lines, state, files_per_batch=2, max_batches=1)
    final = ingest_files_once(spark, lines, state, files_per_batch=2)
    again = ingest_files_once(spark, lines, state, files_per_batch=2)
    expected = parse_arrival_lines(spark, small_root)
    assert final.count() == expected.count() == again.count()
    assert final.exceptAll(expected).count() == 0
    assert final.groupBy("file_name", "line_no").count().where("count > 1").count() == 0


def test_latest_votes_stream_equals_batch(spark, small_root, tmp_path):
    from tidemark.plans.votes import load_latest_votes
    from tidemark.streaming.upserts import stream_latest_votes
    out = stream_latest_votes(spark, small_root, state_dir=str(tmp_path / "v"))
    batch = load_latest_votes(spark, small_root)
    assert out.count() == batch.count() and out.exceptAll(batch).count() == 0


def test_title_counts_stream_equals_batch(spark, small_root, tmp_path):
    from tidemark.functions.text import title_of
    from tidemark.streaming.aggregates import stream_title_counts
    out = stream_title_counts(spark, small_root, state_dir=str(tmp_path / "t"))
    raw = spark.read.parquet(os.path.join(small_root, "manifest_train.parquet")) \
        .dropDuplicates(["passenger_id", "recorded_at"])
    batch = (raw.groupBy(title_of("name").alias("title")).agg(F.count(F.lit(1)).alias("records"))
             .where("title is not null"))
    assert out.count() == batch.count() and out.exceptAll(batch).count() == 0


def test_arrivals_are_labelled_once_over_batches_and_restarts(spark, small_root, tmp_path):
    from tidemark.plans import features as Fe
    from tidemark.plans import manifest as M
    from tidemark.streaming.arrivals import score_arrivals

    class BySex:
        """Labels women 1; stands in for a fitted model."""
        def transform(self, df):
            return df.withColumn("prediction", F.col("features")[Fe.BASE_FEATURES.index("Sex")].cast("double"))

    train = M.load_current(spark, small_root, "manifest_train").cache()
    cleaning, cleaned = M.clean_training(train)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def arrive(name, lines):
        rows = [(name, i, line, datetime(2026, 5, 1)) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp") \
            .write.mode("append").parquet(landing)
        return score_arrivals(spark, cleaning, train, Fe.zscore_model(cleaned), BySex(), state, landing)

    # Invented passengers: one comes twice in a file and again in the next, one line is cut short.
    ada = '900001,1,"Adair, Mrs. Tom (Ada Bly)",female,30,1,0,77,50.0,C1,S'
    tom = '900002,1,"Adair, Mr. Tom",male,,1,0,77,50.0,C1,S'
    assert arrive("a.csv", [ada, ada, "900003,1"]).count() == 1
    final = arrive("b.csv", [tom, ada])
    assert final.columns == ["passenger_id", "prediction"]
    assert sorted(r[0] for r in final.collect()) == [900001, 900002]
    assert [r["line"] for r in spark.read.parquet(state + "/quarantine").collect()] == ["900003,1"]
