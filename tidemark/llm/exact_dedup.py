"""Exact deduplication by comparing recipes of content-defined chunks.

Every text is cut into chunks at line and sentence ends, so equal passages give
equal chunks wherever they stand. Chunks are deduplicated to short identifiers.
An identifier is verified: where two different chunks share a 64-bit hash, told
apart by SHA-256, they get different ordinals. A text's recipe is the ordered
list of its chunks' identifiers, and texts are equal when their recipes are. Long
texts never move; only hashes and identifiers are shuffled.

Texts are compared after lower-casing A-Z. A null text counts as empty, and all
empty texts form one group. Of equal texts the row with the largest key stays; a
null key is the smallest. Of rows repeated with the same key, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import ascii_lower, keep_rows, stored

#: A chunk ends at the first line or sentence end after 1,024 characters, or at 8,192.
CHUNK = r"(?s).{1024,8191}?[\n.!?]|.{1,8192}"


def text_digest(text: Column) -> Column:
    """SHA-256, in hexadecimal, of a text with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def recipes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row``, ``key``, ``digest`` and ``recipe``."""
    cut = stored(
        docs.select(F.col(key).alias("key"), ascii_lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
        .select(F.monotonically_increasing_id().alias("row"), "key", F.sha2("text", 256).alias("digest"),
                F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
                            lambda c: F.struct(F.xxhash64(c).alias("hash"), F.sha2(c, 256).alias("check")))
                .alias("chunks")), "exact_dedup_chunks")
    places = cut.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    # Different chunks with one hash: all but the first get an ordinal above 0.
    clashes = (places.select("hash", "check").distinct()
               .withColumn("ordinal", F.row_number().over(Window.partitionBy("hash").orderBy("check")) - 1)
               .where("ordinal > 0"))
    lists = (places.join(clashes, ["hash", "check"], "left")
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                 "at", "hash", F.coalesce("ordinal", F.lit(0)).alias("ordinal")))).alias("list"))
             .select("row", F.transform("list", lambda c: F.struct(c["hash"], c["ordinal"])).alias("recipe")))
    return (cut.select("row", "key", "digest").join(lists, "row", "left")
            .withColumn("recipe", F.coalesce("recipe", F.expr("array()").cast(lists.schema["recipe"].dataType))))


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    rows = stored(recipes(docs, key, text), "exact_dedup_recipes")
    groups = rows.groupBy("recipe").agg(F.count(F.lit(1)).alias("group_size"),
                                        F.max(F.struct("key", "row")).alias("keep"))
    return rows.join(groups, "recipe").select(
        F.col("key").alias(key), F.col("keep.key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    judged = exact_groups(docs, key, text).select(F.col(key).alias("key"), F.col("text_sha256").alias("digest"), "kept")
    return keep_rows(docs, key, text_digest(F.col(text)), judged)
