"""Arrival files: load each file exactly once, and score arriving passengers.

``ingest_files_once`` commits whole files: a batch of pending files is parsed
and written to a new folder (valid and quarantined lines in separate
``status=`` tables), and only then are its file names and folder appended to
the commit log. A restart lists files again and skips committed ones; a
folder whose batch never committed is simply not read, so every file lands
exactly once however often the job stops. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import match_key
from tidemark.operators.groups import attach_by_key, key_counts
from tidemark.plans import features as Fe
from tidemark.plans import manifest as M
from tidemark.plans.arrivals import read_lines
from tidemark.session import work_path
from tidemark.sources.arrivals import ARRIVAL_FIELDS, ARRIVAL_LINES_SCHEMA, PARSED_COLUMNS, parse_lines
from tidemark.sources.tables import materialize
from tidemark.streaming.snapshots import new_folder, read_log, stream_source

FILES_PER_BATCH = 10_000
LABELLED = "passenger_id bigint, match_key string, prediction int"


def ingest_files_once(spark: SparkSession, lines: DataFrame, state_dir: str,
                      files_per_batch: int = FILES_PER_BATCH, max_batches: int | None = None) -> DataFrame:
    """Parse pending files in received_at order, ``files_per_batch`` at a time;
    ``max_batches`` stops early (the next call resumes). Returns the committed table."""
    log = os.path.join(state_dir, "_committed_files")
    batches = os.path.join(state_dir, "batches")
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    ran = 0
    while max_batches is None or ran < max_batches:
        done = read_log(spark, log)
        pending, batch_id = files, 0
        if done is not None:
            pending = files.join(done.select("file_name"), "file_name", "left_anti")
            batch_id = done.agg(F.max("batch")).first()[0] + 1
        names = [(r["file_name"],) for r in pending.orderBy("received_at", "file_name").limit(files_per_batch).collect()]
        if not names:
            break
        chunk = spark.createDataFrame(names, "file_name string")
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        parse_lines(lines.join(F.broadcast(chunk), "file_name", "left_semi")).write.mode("errorifexists") \
            .partitionBy("status").parquet(os.path.join(batches, f"attempt={attempt}"))
        # One file, so that a stop while committing leaves all of the batch's entry or none.
        chunk.select("file_name", F.lit(batch_id).cast("long").alias("batch"), F.lit(attempt).alias("attempt")) \
            .coalesce(1).write.mode("append").parquet(log)
        ran += 1
    done = read_log(spark, log)
    if done is None:
        return spark.createDataFrame([], parse_lines(lines.limit(0)).schema)
    committed = done.select("attempt", "file_name").distinct()
    table = spark.read.parquet(batches).withColumn("attempt", F.col("attempt").cast("string"))
    return table.join(committed, ["attempt", "file_name"], "left_semi").select(*PARSED_COLUMNS)


def ingest_arrival_files_once(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    state_dir = state_dir or work_path(spark, "streams", "arrival_ingest", fresh=True)
    return ingest_files_once(spark, read_lines(spark, root), state_dir)


def _labelled(spark: SparkSession, sink: str, log: str, but: int | None = None) -> DataFrame:
    """Passengers labelled by committed batches; ``but`` leaves out a batch that runs again."""
    done = read_log(spark, log)
    if done is None:
        return spark.createDataFrame([], LABELLED)
    last = done.groupBy("batch").agg(F.max_by("attempt", "committed_at").alias("attempt"))
    if but is not None:
        last = last.where(F.col("batch") != but)
    return spark.read.schema(f"{LABELLED}, attempt string").parquet(sink).join(last, "attempt", "left_semi").drop("attempt")


def score_arrivals(spark: SparkSession, cleaning: PipelineModel, train_current: DataFrame,
                   scaler, model, state_dir: str, source: str) -> DataFrame:
    """Label every passenger of a stream of raw arrival lines once: ``passenger_id, prediction``.

    Of several valid lines of one passenger the first counts: the earliest batch,
    then the least file name and line number. Peers are counted over labelled records
    and all passengers that arrived so far. Malformed lines are written to
    ``quarantine`` below ``state_dir``. A batch that runs again replaces its result.
    """
    sink, log = os.path.join(state_dir, "labels"), os.path.join(state_dir, "_labelled_batches")
    stream = spark.readStream.schema(ARRIVAL_LINES_SCHEMA).parquet(source)
    keys = ["match_key"]
    known = materialize(key_counts(train_current.select(match_key("name").alias("match_key")), keys, "n"),
                        new_folder(state_dir, "labelled_keys"))

    def label(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        parsed = materialize(parse_lines(batch), os.path.join(state_dir, "parsed", attempt))
        bad = parsed.where("status = 'quarantined'").select("file_name", "line_no")
        batch.join(bad, ["file_name", "line_no"], "left_semi").write.parquet(
            os.path.join(state_dir, "quarantine", f"attempt={attempt}"))
        earlier = _labelled(spark, sink, log, batch_id)
        fields = [n for n, _ in ARRIVAL_FIELDS]
        new = (parsed.where("status = 'ok'").groupBy(M.KEY)
               .agg(F.min_by(F.struct(*[f for f in fields if f != M.KEY]), F.struct("file_name", "line_no")).alias("row"))
               .select(M.KEY, "row.*").join(earlier.select(M.KEY), M.KEY, "left_anti"))
        new = materialize(new, os.path.join(state_dir, "passengers", attempt))
        arrived = earlier.select("match_key").unionByName(new.select(match_key("name").alias("match_key")))
        counts = known.unionByName(key_counts(arrived, keys, "n")).groupBy("match_key").agg(F.sum("n").alias("n"))
        cleaned = attach_by_key(cleaning.transform(new), counts, keys, "n").withColumn("peer_count", F.col("n") - 1)
        rows = Fe.assembled(cleaned.select(*M.SCORING_COLUMNS), scaler, Fe.BASE_FEATURES, with_label=False)
        labels = model.transform(rows).select(M.KEY, F.col("prediction").cast("int").alias("prediction"))
        new.select(M.KEY, match_key("name").alias("match_key")).join(labels, M.KEY).write.parquet(
            os.path.join(sink, f"attempt={attempt}"))
        spark.createDataFrame([(int(batch_id), attempt)], "batch bigint, attempt string") \
            .withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log)

    query = (stream.writeStream.foreachBatch(label)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _labelled(spark, sink, log).select(M.KEY, "prediction")


def stream_score_arrivals(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Score arriving passengers with the saved naive Bayes job model and the
    cleaning recipe fitted on labelled records (both loaded from storage)."""
    from tidemark.models.bayes import GaussianBayesModel
    from tidemark.plans.jobs import run_base_job

    state_dir = state_dir or work_path(spark, "streams", "score_arrivals", fresh=True)
    job_dir = new_folder(state_dir, "job")
    run_base_job(spark, root, "nb", out_dir=job_dir)
    train = materialize(M.load_current(spark, root, "manifest_train"), new_folder(state_dir, "train"))
    cleaning_dir = new_folder(state_dir, "cleaning")
    M.cleaning_pipeline().fit(train).write().save(cleaning_dir)
    cleaning = PipelineModel.load(cleaning_dir)
    _, cleaned = M.clean_training(train, cleaning)
    scaler = Fe.zscore_model(cleaned)
    model = GaussianBayesModel.load(os.path.join(job_dir, "model"))
    return score_arrivals(spark, cleaning, train, scaler, model, state_dir, stream_source(root, "arrival_lines"))
