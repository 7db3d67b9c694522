"""Quality rules as a short-circuit cascade.

Every text gets the same basic measures. Texts that pass the basic rule go
through further rules, and the first that rejects a text ends its run. The order
comes from a sample: each rule's cost and the share it rejects are measured
there, and rules run by descending rejections per second. The order changes the
run time and the rule named, never which texts are kept.

A null text counts as empty. An empty text has no words, so it fails the basic
rule. Repeated rows are judged alike, and other columns pass through unread.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name
from tidemark.llm.words import WordCutter, combine, per_text, small_batches

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
ASCII = bytes(range(128))
#: Characters of scripts that put no spaces between words: Thai to Myanmar, Khmer, Tai, Balinese, Javanese, Chinese, Japanese.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u2e80-\u31ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaa7f\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]+")
SAMPLE_ROWS = 1000
REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, failed_rule string")


class Rule(NamedTuple):
    """``rejects(text, n_words)`` is true for a text that must go."""

    name: str
    rejects: Callable[[bytes, int], bool]


def many_symbols(text: bytes, n_words: int) -> bool:
    """More than three symbols to ten words: markup or noise."""
    return 10 * (len(text) - len(text.translate(None, SYMBOLS))) > 3 * n_words


def shouting(text: bytes, n_words: int) -> bool:
    """More than half of the letters, of any script, are capitals."""
    others = text.translate(None, ASCII).decode(errors="replace")
    letters = len(text) - len(text.translate(None, LETTERS)) + sum(map(str.isalpha, others))
    return 2 * (len(text) - len(text.translate(None, UPPER)) + sum(map(str.isupper, others))) > letters > 0


def many_exclamations(text: bytes, n_words: int) -> bool:
    """More than one exclamation mark to two words."""
    return 2 * text.count(b"!") > n_words


def one_word_rules(text: bytes, n_words: int) -> bool:
    """One word makes up more than three tenths of the text."""
    return 10 * Counter(text.split()).most_common(1)[0][1] > 3 * n_words


def odd_word_length(text: bytes, n_words: int) -> bool:
    """Words have more than 40 characters on average: encoded data or text without spaces.

    Characters of scripts that are written without spaces do not count.
    """
    return len(text) > 41 * n_words and len(UNSPACED.sub("", text.decode(errors="replace"))) > 41 * n_words


RULES = (Rule("many_symbols", many_symbols), Rule("shouting", shouting),
         Rule("many_exclamations", many_exclamations), Rule("one_word_rules", one_word_rules),
         Rule("odd_word_length", odd_word_length))


def _basics(raw: np.ndarray, at: np.ndarray, cutter: WordCutter, symbol: np.ndarray) -> list[np.ndarray]:
    words = cutter.cut(raw, at)
    n_words = np.diff(words.at)
    inside = ~cutter.space[raw] & ((raw & 0xC0) != 0x80)   # first bytes of characters in words
    dup_lines = np.zeros(len(n_words), np.int64)
    for i in range(len(n_words)):
        lines = raw[at[i]:at[i + 1]].tobytes().split(b"\n")
        if len(set(lines)) < len(lines):
            lines = [x for x in lines if x.strip()]
            dup_lines[i] = len(lines) - len(set(lines))
    # Windows of three words, told apart by text; equal neighbours in sorted order are repeats.
    owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    window = combine(words.prints, 3)
    whole = owner[:len(window)] == owner[len(owner) - len(window):]
    place = np.flatnonzero(whole)
    key = window[place] ^ (owner[place] * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.prints), bool)
    for i in range(3):
        covered[place[twice] + i] = True
    return [n_words, per_text(inside, at), per_text(symbol[raw], at), dup_lines, per_text(covered, words.at)]


def _judge(texts: Iterator[pa.Array], rules: tuple[Rule, ...]) -> Iterator[pa.Array]:
    cutter = WordCutter(lower=False)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    for column in texts:
        found = []
        for _, raw, at in small_batches([pa.record_batch([column], ["text"])]):
            n_words, chars, symbols, lines, repeats = _basics(raw, at, cutter, symbol)
            failed = (n_words < 50) | (100 * repeats > 50 * n_words)
            reason: list[str | None] = ["basics" if x else None for x in failed]
            for i in np.flatnonzero(~failed):
                text = raw[at[i]:at[i + 1]].tobytes()
                reason[i] = next((r.name for r in rules if r.rejects(text, int(n_words[i]))), None)
            found.append(pa.StructArray.from_arrays(
                [pa.array(x) for x in (n_words, chars, symbols, lines, repeats, failed,
                                       np.array([x is None for x in reason], bool))]
                + [pa.array(reason, pa.string())], REPORT.replace(",", "").split()[::2]))
        yield pa.concat_arrays(found) if found else pa.array([], pa.struct(
            [(c, pa.int64()) for c in REPORT.replace(",", "").split()[:10:2]]
            + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("failed_rule", pa.string())]))


def order_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """Order ``rules`` by rejections per second on about ``sample_rows`` rows of the one column."""
    rows = texts.count()
    if rows == 0:
        return rules
    text = texts.columns[0]
    names = [r.name for r in rules]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sample = [x.encode() for x in batch.column(0).to_pylist() if x and not x.isspace()]
            cost, hits = [], []
            for rule in rules:
                began = time.perf_counter()
                hits.append(sum(bool(rule.rejects(x, len(x.split()) or 1)) for x in sample))
                cost.append(time.perf_counter() - began)
            yield pa.record_batch([pa.array(names), pa.array(cost), pa.array(hits, pa.int64())],
                                  ["rule", "cost", "hits"])

    sample = texts.select(text).sample(min(1.0, 1.2 * sample_rows / rows), seed=7).limit(sample_rows)
    seen = {r.rule: r for r in sample.mapInArrow(measure, "rule string, cost double, hits long")
            .groupBy("rule").agg(F.sum("cost").alias("cost"), F.sum("hits").alias("hits")).collect()}
    return tuple(sorted(rules, key=lambda r: -(seen[r.name].hits + 0.5) / (seen[r.name].cost + 1e-9)
                        if r.name in seen else 0.0))


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                  sample_rows: int = SAMPLE_ROWS) -> tuple[DataFrame, str]:
    """``docs`` with one added struct column of measures and verdict, and that column's name.

    Fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word windows that occur twice or more), ``base_failed``, ``kept`` and
    ``failed_rule``.
    """
    ordered = order_rules(docs.select(text), rules, sample_rows)

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _judge(texts, ordered)

    # Marked as non-deterministic so that a filter on the verdict does not run it a second time.
    udf = F.arrow_udf(judge, REPORT).asNondeterministic()
    name = free_name(docs, "quality_report")
    return docs.withColumn(name, udf(F.col(text))), name


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their columns unchanged."""
    judged, report = judge_quality(docs, text)
    return judged.where(F.col(report)["kept"]).drop(report)
