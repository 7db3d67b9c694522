"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_path
from tidemark.sources.tables import materialize

#: Pattern of a word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared work folder and read it back."""
    return materialize(df, work_path(df.sparkSession, name, fresh=True))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def fold_of(key: Column, folds: int) -> Column:
    """Stable fold of a key: the CRC-32 of its text modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def keep_rows(docs: DataFrame, key: str, digest: Column, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with the columns of ``docs``.

    ``judged`` has ``key``, ``digest`` and ``kept`` for every row. Texts stay where they
    are as long as the list of rows to drop can be broadcast. Rows that share a key and a
    digest can't be told apart: one of them stays if any is kept.
    """
    name = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))
    own, print_ = free_name(docs, "own"), free_name(docs, "print")
    touched = stored(judged.groupBy(name(F.col("key")).alias(own), F.col("digest").alias(print_))
                     .agg(F.count(F.lit(1)).alias("n"), F.max("kept").alias("kept")).where("n > 1 or not kept"), "dropped_rows")
    marked = docs.withColumns({own: name(F.col(key)), print_: digest})
    repeated = touched.where("kept").select(own, print_)
    kept = marked.join(touched.select(own, print_), [own, print_], "left_anti").select(*marked.columns)
    if not repeated.isEmpty():
        kept = kept.unionByName(marked.join(repeated, [own, print_], "left_semi").dropDuplicates([own, print_]))
    return kept.drop(own, print_)
