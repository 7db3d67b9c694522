"""CSV exports that read back to exactly the rows written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.features import cleaned_tables
from tidemark.session import work_path
from tidemark.sources.tables import read_written_table, write_table


def export_cleaned_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned labelled table as CSV with a header (overwriting) and
    return it read back with the cleaned table's schema."""
    cleaned, _ = cleaned_tables(spark, root)
    path = out_dir or work_path(spark, "cleaned_csv", fresh=True)
    write_table(cleaned, path)
    return read_written_table(spark, path, cleaned.schema)
