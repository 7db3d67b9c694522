"""Readers and writers for tables: Parquet inputs, CSV files and materialised steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Reader-side NULL marker that cannot appear in written text.
NULL_TOKEN = "\u0000"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV scan with a header row. Quoted fields may hold commas and doubled
    quotes; an empty field is missing. Give ``schema`` in production: inference
    costs a full extra pass over the files."""
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", False).option("mode", "FAILFAST"))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write CSV with a header into a new folder. Fields with commas or quotes
    are quoted with inner quotes doubled; NULL is an empty field and an empty
    string is written quoted, so the two stay apart on reading back. An
    existing folder is never replaced: write each version to a new path."""
    (df.write.mode("errorifexists").option("header", True).option("quote", '"')
       .option("escape", '"').option("emptyValue", '""').option("nullValue", None)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_written_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back a folder written by ``write_table`` with its known schema.

    An unquoted empty field is NULL and a quoted empty field is the empty
    string: the reader's NULL token is set to a value that never occurs in
    text, so only truly empty fields map to it."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", NULL_TOKEN).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").schema(schema).csv(path))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Used where several passes read the same intermediate result: the shuffle
    behind it runs once, later passes read only the columns they need, and the
    lineage is cut so a lost executor does not recompute the whole chain."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
