"""License notices in texts, found by voting on diagonals.

Known notices are templates. The hashes of all runs of ``GRAM`` words in a text are
joined to the places where the templates have them; there are only a few hundred such
places. A match votes for its diagonal: its place in the text less its place in the
template. A notice copied word for word gives one diagonal with a vote for every run.
Words put in or left out move the rest of a notice to a diagonal nearby, so diagonals at
most ``SHIFT`` apart whose places lie close together are merged to one span. A span is verified
by the words themselves, which rules out equal hashes of different words, and by the
share of the template that it holds: ``MIN_SHARE`` at least.

Beside the notices, a few phrases name a license wherever they stand.

Letters A-Z are lower-cased. A null text counts as empty and has no words. Repeated rows
are scanned each. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import ascii_lower

#: A word is a run of ASCII letters and digits and of all characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
SHIFT = 8
MIN_SHARE = 0.7

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences by which works state their license, as its publishers word them, and its label.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International"),
]


def word_runs(words: Column) -> Column:
    """Hash of every ``GRAM`` successive words."""
    return F.when(F.size(words) >= GRAM, F.transform(
        F.sequence(F.lit(1), F.size(words) - GRAM + 1), lambda i: F.xxhash64(F.slice(words, i, GRAM)))).otherwise(F.array().cast("array<long>"))


def template_places(docs: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """Every place of every notice: ``hash``, ``words``, ``template``, ``label``, ``place`` and the notice's ``places``."""
    lines = F.inline(F.array(*(F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"))
                               for i, (label, text) in enumerate(notices))))
    words = docs.sparkSession.range(1).select(lines).withColumn("all", F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), F.lit(0)))
    return (words.select("template", "label", "all", (F.size("all") - GRAM + 1).alias("places"), F.posexplode(word_runs(F.col("all"))).alias("place", "hash"))
            .select("hash", F.slice("all", F.col("place") + 1, GRAM).alias("words"), "template", "label", "place", "places"))


def _phrases(words: Column, phrases: dict[str, str]) -> Column:
    """Number, first and last place, and labels of the phrases in a text."""
    text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    anyone = "|".join(phrases)
    found = F.regexp_extract_all(text, F.lit(f" ({anyone})(?= )"), F.lit(1))
    before = lambda pattern: F.regexp_count(F.regexp_extract(text, pattern, 1), F.lit("[^ ]+")).cast("long")
    label = F.create_map(*(F.lit(x) for pair in phrases.items() for x in pair))
    some = F.struct(F.size(found).cast("long").alias("n"), before(f"^(.*?) (?:{anyone})(?= )").alias("first"),
                    before(f"^(.*) (?:{anyone})(?= )").alias("last"), F.transform(found, lambda p: label[p]).alias("labels"))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"),
                    F.array().cast("array<string>").alias("labels"))
    return F.when(F.regexp_like(text, F.lit(f" (?:{anyone}) ")), some).otherwise(none)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] = NOTICES,
         phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words``, ``phrases`` and ``spans``.

    ``phrases`` has the number ``n`` of places where a phrase stands, their ``first`` and
    ``last`` word (from 0) and ``labels``. ``spans`` lists the notices found: ``first``
    and ``last`` word, ``label`` and ``share``, the part of the notice that is there.
    """
    lower = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                        F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words"))
            .select("*", F.struct("key", F.size("words").cast("long").alias("n_words"), _phrases(F.col("words"), phrases).alias("phrases")).alias("text"),
                            # Each text has one entry of hash 0, which carries it through the join.
                    F.concat(F.array(F.lit(0).cast("long")), word_runs(F.col("words"))).alias("runs")))
    places = template_places(docs, notices)
    places = places.unionByName(docs.sparkSession.range(1).select(F.lit(0).cast("long").alias("hash")), allowMissingColumns=True)
    carrier = F.col("template").isNull()
    votes = (rows.select("row", "words", "text", F.posexplode("runs").alias("at", "hash"))
             .join(F.broadcast(places.withColumnRenamed("words", "own")), "hash")
             .where(((F.col("at") == 0) & carrier) | ((F.col("at") > 0) & (F.slice("words", F.greatest("at", F.lit(1)), GRAM) == F.col("own"))))
             .select("row", F.when(carrier, F.col("text")).alias("text"), "template", "label", "place", "places", (F.col("at") - 1).alias("at")))
    # From here on, everything happens within one text.
    diagonals = (votes.repartition("row").groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.first("text", ignorenulls=True).alias("text"), F.first("label").alias("label"), F.first("places").alias("places"),
                      F.min("at").alias("first"), (F.max("at") + GRAM - 1).alias("last"), F.collect_set("place").alias("held")))
    order = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    near = ((F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) <= SHIFT)
            & (F.col("first") - F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) <= SHIFT))
    spans = (diagonals.withColumn("new", F.when(near, 0).otherwise(1)).withColumn("span", F.sum("new").over(order))
             .groupBy("row", "template", "span")
             .agg(F.first("text", ignorenulls=True).alias("text"), F.first("label").alias("label"), F.min("first").alias("first"), F.max("last").alias("last"),
                  (F.size(F.array_distinct(F.flatten(F.collect_list("held")))) / F.first("places")).alias("share")))
    found = F.when(F.col("share") >= MIN_SHARE, F.struct("first", "last", "label", "share"))
    return (spans.groupBy("row").agg(F.first("text", ignorenulls=True).alias("text"), F.sort_array(F.collect_list(found)).alias("spans"))
            .select(F.col("text.key").alias(key), "text.n_words", "text.phrases", "spans"))
