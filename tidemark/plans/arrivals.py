"""Arrival files: parse raw CSV lines into passenger rows and keep the
malformed ones apart for inspection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_path
from tidemark.sources.arrivals import ARRIVAL_LINES_SCHEMA, parse_lines
from tidemark.sources.tables import table_path

LINES = "arrival_lines"


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival lines, read with their explicit schema."""
    return spark.read.schema(ARRIVAL_LINES_SCHEMA).parquet(table_path(root, LINES))


def write_parsed(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Write valid rows and quarantined lines to their own tables; return both
    read back as one table."""
    parsed.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    spark = parsed.sparkSession
    return spark.read.parquet(out_dir).select(*parsed.columns)


def parse_arrival_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parsed arrival lines (status 'ok') and quarantined ones, written as the
    ``status=ok`` and ``status=quarantined`` tables of one folder."""
    parsed = parse_lines(read_lines(spark, root))
    return write_parsed(parsed, work_path(spark, "arrivals_parsed", fresh=True))
