"""Streaming upserts: keep the latest version of each key as records arrive.

The stream reads a table (or a landing folder of files) with Structured
Streaming; every micro-batch is merged into a versioned snapshot table, the
latest version per key winning. Progress lives in the query's checkpoint, so a
stopped job resumes after its last committed batch, and because a
latest-wins merge is idempotent and order-free, the final table does not
depend on batch boundaries, stops or restarts.

Each merge rewrites the snapshot: cost grows with the target, which is the
price of plain Parquet. A table format with MERGE would rewrite only touched
files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.records import latest_per_key
from tidemark.session import work_path
from tidemark.sources.tables import table_path
from tidemark.streaming.snapshots import SnapshotTable, stream_source


def upsert_stream(spark: SparkSession, source: str, schema, keys: Sequence[str], order_col: str,
                  state_dir: str, max_files_per_trigger: int | None = None) -> SnapshotTable:
    """Run the stream to the end of the available input, merging into the
    snapshot table at ``state_dir/target``; returns that table."""
    target = SnapshotTable(spark, os.path.join(state_dir, "target"))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = target.read()
        rows = batch if previous is None else previous.unionByName(batch)
        target.commit(latest_per_key(rows, keys, order_col), batch_id)

    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return target


def incremental_manifest_upsert(spark: SparkSession, root: str, state_dir: str | None = None,
                                source: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Labelled manifest records merged into a current table keyed by
    passenger_id; the greatest recorded_at wins, late loads included."""
    state_dir = state_dir or work_path(spark, "streams", "manifest_upsert", fresh=True)
    schema = spark.read.parquet(table_path(root, "manifest_train")).schema
    target = upsert_stream(spark, source or stream_source(root, "manifest_train"), schema,
                           ["passenger_id"], "recorded_at", state_dir, max_files_per_trigger)
    return target.read()


def stream_latest_votes(spark: SparkSession, root: str, state_dir: str | None = None,
                        source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Base-model votes upserted as they arrive: the latest scored_at per
    (passenger_id, model) wins."""
    state_dir = state_dir or work_path(spark, "streams", "latest_votes", fresh=True)
    schema = spark.read.parquet(table_path(root, "model_votes")).schema
    target = upsert_stream(spark, source or stream_source(root, "model_votes"), schema,
                           ["passenger_id", "model"], "scored_at", state_dir, max_files_per_trigger)
    return target.read()
