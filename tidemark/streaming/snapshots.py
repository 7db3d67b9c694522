"""Versioned snapshot tables with a commit log, the sink of the incremental jobs.

A merge writes a complete new version of the table into a folder of its own
and only then appends ``(version, folder)`` to the commit log; readers take the
folder of the greatest committed version. Nothing is ever deleted or
overwritten: a job that dies mid-write leaves an uncommitted folder that no
reader sees, and a retried micro-batch (same batch id) writes a fresh folder
and commits it again. Every merge here is idempotent, so replaying a batch
gives the same table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet commit log, or None before the first commit."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def new_folder(parent: str, label: str) -> str:
    """A folder name under ``parent`` that no earlier attempt used."""
    return os.path.join(parent, f"{label}-{uuid.uuid4().hex[:12]}")


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.log = os.path.join(path, "_commits")

    def latest(self):
        log = read_log(self.spark, self.log)
        if log is None:
            return None
        row = log.orderBy(F.desc("version"), F.desc("committed_at")).first()
        return None if row is None else row

    def latest_version(self) -> int | None:
        row = self.latest()
        return None if row is None else row["version"]

    def read(self) -> DataFrame | None:
        row = self.latest()
        return None if row is None else self.spark.read.parquet(row["folder"])

    def commit(self, df: DataFrame, version: int) -> None:
        folder = new_folder(self.path, f"v{version}")
        df.write.mode("errorifexists").parquet(folder)
        self.spark.createDataFrame([(int(version), folder)], "version bigint, folder string") \
            .withColumn("committed_at", F.current_timestamp()) \
            .write.mode("append").parquet(self.log)

    def next_version(self) -> int:
        v = self.latest_version()
        return 0 if v is None else v + 1


def stream_source(root: str, name: str) -> str:
    """Path of a table as a stream source: a landing folder as is, a single
    Parquet file through a one-name glob of its folder."""
    path = os.path.join(root, f"{name}.parquet")
    if os.path.isdir(path) or "://" in root:
        return path
    return os.path.join(root, "{" + f"{name}.parquet" + "}")
