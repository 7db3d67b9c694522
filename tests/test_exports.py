"""CSV round trips of the cleaned table, including awkward text."""

from __future__ import annotations

import os

from tidemark.plans.exports import export_cleaned_csv
from tidemark.plans.features import cleaned_tables
from tidemark.sources.tables import read_written_table, write_table


def test_cleaned_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) \
        else os.path.join(data_dir, "sf0.001")
    back = export_cleaned_csv(spark, root, out_dir=str(tmp_path / "cleaned"))
    cleaned, _ = cleaned_tables(spark, root)
    assert back.count() == cleaned.count()
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0
    assert back.columns == cleaned.columns


def test_awkward_text_round_trip(spark, tmp_path):
    # Made-up values covering commas, quotes, accents, spaces, empty text and NULL.
    rows = [(1, 'Doe, Mrs. Al (Bo")"', "  lead", "trail  ", "Óisric,  Jas"),
            (2, "", None, "a\nb", 'x"y'), (3, None, "", " ", ",")]
    schema = "id bigint, a string, b string, c string, d string"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "awkward")
    write_table(df, path)
    back = read_written_table(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
