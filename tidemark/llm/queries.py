"""The corpus operators applied to the tables of one folder.

Every function takes ``(spark, root)``, reads whole tables of that folder and
returns one row for each input row or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, language_id, lexical_search, license_scan, near_dedup, ngram_scoring, packing, quality_classifier, quality_rules, source_mixing, url_filter
from tidemark.llm.tables import fold_of
from tidemark.sources.tables import read_parquet_table


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged, report = quality_rules.judge_quality(read_parquet_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", f"{report}.*")


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good, learned from labels outside the held-out fifth."""
    docs = read_parquet_table(spark, root, "documents").select("doc_id", "text")
    labels = read_parquet_table(spark, root, "labels").select("doc_id", "quality")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = quality_classifier.fit(docs, labels.where(~held_out), "doc_id", "text", "quality")
    return (docs.select("doc_id", held_out.alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from documents outside the held-out quarter."""
    docs = read_parquet_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = language_id.fit(docs.where(~held_out), "doc_id", "text", "lang")
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in sequences of up to 2048, one row per piece."""
    pieces = packing.pack(read_parquet_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document, and the document of it that stays."""
    return exact_dedup.exact_groups(read_parquet_table(spark, root, "documents"))


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return source_mixing.mixing_report(read_parquet_table(spark, root, "documents"))


def filter_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_parquet_table(spark, root, "pages")
    links = (pages.select("url", F.explode(url_filter.page_links(F.col("url"), F.col("html"))).alias("target")))
    judged = url_filter.judge_urls(pages, links)
    same = judged["url"].eqNullSafe(pages["url"])
    return pages.select("page_id", "url").join(judged, same).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether the document stays."""
    return near_dedup.near_groups(read_parquet_table(spark, root, "documents"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learned from documents outside the held-out seventh."""
    docs = read_parquet_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 7) == 2
    model = ngram_scoring.fit(docs.where(~held_out))
    return ngram_scoring.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank(read_parquet_table(spark, root, "documents"), read_parquet_table(spark, root, "benchmark"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document.

    The score is the largest share of a notice that a document holds; a phrase alone counts half.
    """
    found = license_scan.scan(read_parquet_table(spark, root, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    share = F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.col("phrases.n").alias("n_base"), F.col("phrases.first").alias("first_word"),
        F.col("phrases.last").alias("last_word"), joined(F.col("phrases.labels")).alias("base_labels"),
        joined(F.concat("phrases.labels", F.transform("spans", lambda s: s["label"]))).alias("labels"),
        F.greatest(share, F.when(F.col("phrases.n") > 0, 0.5).otherwise(0.0)).alias("score"))
