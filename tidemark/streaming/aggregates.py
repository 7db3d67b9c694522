"""Running aggregates over streamed manifest records.

Records are deduplicated on (passenger_id, recorded_at) in streaming state,
then aggregated; in update mode every micro-batch emits the new totals of the
groups it touched, which replace those groups in a snapshot table. No
watermark is set, so a record arriving any number of days late still updates
its own group and nothing is dropped; the price is deduplication state that
grows with the number of distinct records, which belongs in the RocksDB state
store on a cluster (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.session import work_path
from tidemark.sources.tables import table_path
from tidemark.streaming.snapshots import SnapshotTable, stream_source


def utc_day(ts: str | Column) -> Column:
    """Calendar day in UTC whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def running_aggregate(spark: SparkSession, stream: DataFrame, keys: Sequence[str],
                      aggs: Sequence[Column], finish: dict[str, Column], state_dir: str) -> DataFrame:
    """Keep ``aggs`` per ``keys`` up to date in a snapshot table; ``finish``
    adds derived columns to the emitted rows."""
    target = SnapshotTable(spark, os.path.join(state_dir, "target"))
    grouped = stream.groupBy(*keys).agg(*aggs)

    def merge(batch: DataFrame, batch_id: int) -> None:
        updated = batch.withColumns(finish) if finish else batch
        previous = target.read()
        if previous is None:
            merged = updated
        else:
            fresh = updated.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
            cond = None
            for k in keys:
                c = previous[k].eqNullSafe(fresh[f"__k_{k}"])
                cond = c if cond is None else cond & c
            kept = previous.join(fresh, cond, "left_anti")
            merged = kept.unionByName(updated)
        target.commit(merged, batch_id)

    query = (grouped.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return target.read()


def _records(spark: SparkSession, root: str, source: str | None, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(table_path(root, "manifest_train")).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source or stream_source(root, "manifest_train"))
    return stream.dropDuplicates(["passenger_id", "recorded_at"])


def stream_daily_boardings(spark: SparkSession, root: str, state_dir: str | None = None,
                           source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records and survival rate per (UTC day of recorded_at, embarked as found)."""
    state_dir = state_dir or work_path(spark, "streams", "daily_boardings", fresh=True)
    records = _records(spark, root, source, max_files_per_trigger).select(
        utc_day("recorded_at").alias("day"), "embarked", "survived")
    out = running_aggregate(
        spark, records, ["day", "embarked"],
        [F.count(F.lit(1)).alias("records"), F.sum("survived").alias("__survivors")],
        {"survival_rate": F.col("__survivors") / F.col("records")}, state_dir)
    return out.select("day", "embarked", "records", "survival_rate")


def stream_title_counts(spark: SparkSession, root: str, state_dir: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running number of distinct records per normalised title; records without one
    are not counted."""
    state_dir = state_dir or work_path(spark, "streams", "title_counts", fresh=True)
    records = _records(spark, root, source, max_files_per_trigger).select(
        T.title_of("name").alias("title")).where(F.col("title").isNotNull())
    out = running_aggregate(spark, records, ["title"], [F.count(F.lit(1)).alias("records")], {},
                            state_dir)
    return out.select("title", "records")
