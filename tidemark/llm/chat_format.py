"""Format conversations as training windows of bounded length.

Prefix sums of the turns' tokens choose the windows. With a stride of ``budget``
less ``history`` and the system turn's tokens, a turn is new in the window where
its last token falls, and comes again as history in the next ones as long as it
lies within ``history`` tokens before them. Windows hold whole turns, and exceed
the budget only where a single turn has more than ``history`` tokens. A leading
system turn opens every window. The loss covers the texts of assistant turns,
each in the window where it is new.

Control strings inside a text are broken by a backslash: ``</s>`` becomes
``<\\/s>``, and a string that looks broken already gets one more, so the text can
be read back exactly.

A null text or role counts as empty; a null conversation key is one conversation.
Turns with the same number stand in order of role and text, repeated rows are
kept, and an empty table gives no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 512
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: What may follow ``<`` or ``[`` in control strings: ``<|...|>``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``.
TAIL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` without whole control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + TAIL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + TAIL, r"$1$2$3")


def token_estimate(text: Column) -> Column:
    """Words and punctuation marks, plus four for the turn's markers."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")).cast("long") + 4


def format_windows(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: ``conversation``, ``window``, ``text``, ``repeated`` and ``loss_spans``.

    ``repeated`` counts the turns at the start that an earlier window has too.
    ``loss_spans`` has ``start`` and ``length`` in characters of ``text``.
    """
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = (rows.withColumn("tokens", token_estimate(F.col("text"))).withColumn("place", F.row_number().over(order))
                .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
                .withColumn("counted", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
                .withColumn("end", F.sum("counted").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("all", F.sum("counted").over(whole))
                .withColumn("fixed", F.sum(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole))
                .withColumn("stride", F.greatest(F.lit(budget - history) - F.col("fixed"), F.lit(history))))
    window = lambda last: F.floor((F.greatest(last, F.lit(1)) - 1) / F.col("stride"))
    first = F.when(F.col("system"), F.lit(0)).otherwise(window(F.col("end")))
    last = F.when(F.col("system"), window(F.col("all"))).otherwise(F.least(
        window(F.col("all")), F.greatest(first, F.floor((F.col("end") - F.col("counted") + history) / F.col("stride")))))
    head = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    placed = (numbered.withColumn("first", first)
              .select("conv", "place", "role", "first", head.alias("head"), body.alias("body"),
                      F.explode(F.sequence(first, last)).alias("window"))
              .withColumn("new", F.col("window") == F.col("first"))
              .withColumn("piece", F.concat("head", "body", F.lit(CLOSE))))
    inside = Window.partitionBy("conv", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = (placed.withColumn("start", F.sum(F.length("piece")).over(inside) - F.length("piece") + F.length("head"))
             .withColumn("span", F.when(F.col("new") & (F.col("role") == "assistant"),
                                        F.struct("start", F.length("body").cast("long").alias("length"))))
             .groupBy("conv", "window")
             .agg(F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
                  F.sort_array(F.collect_list("span")).alias("loss_spans"),
                  F.count(F.when(~F.col("new"), 1)).alias("repeated"), F.max("new").alias("any")))
    # A turn longer than the stride leaves windows in which nothing is new.
    return spans.where("any").select(
        F.col("conv").alias(conversation), "window",
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text"), "repeated", "loss_spans")


def read_back(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, from its windows alone: ``turns`` (each ``role`` and ``text`` once, in
    order), ``loss_text`` (all text under the loss, unescaped) and ``formatted_chars``."""
    pieces = F.filter(F.split("text", r"<\|im_end\|>\n"), lambda p: p != "")
    turn = lambda p: F.struct(
        F.url_decode(F.substring_index(F.substring(p, len(OPEN) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)$", 1)).alias("text"))
    span = lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    parts = windows.select(
        F.col(conversation), "window", F.length("text").alias("chars"),
        F.transform(F.slice(pieces, F.col("repeated").cast("int") + 1, F.greatest(F.size(pieces), F.lit(1))), turn).alias("turns"),
        F.array_join(F.transform("loss_spans", span), "").alias("loss"))
    ordered = F.sort_array(F.collect_list(F.struct("window", "turns", "loss")))
    return (parts.groupBy(conversation).agg(ordered.alias("parts"), F.sum("chars").alias("formatted_chars"))
            .select(conversation, F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
                    F.array_join(F.transform("parts", lambda p: p["loss"]), "").alias("loss_text"), "formatted_chars"))


def digest(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what ``read_back`` returns, to compare with the input."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(windows, conversation).select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
