"""Language identification in two steps: the family first, then the language.

A text is described by how often its letter pairs occur. Linear support vector
machines tell two families apart each, and the family with most votes wins.
Within it, machines for each pair of its languages decide the same way.

Fitting reads about ``FIT_ROWS`` texts per language, picked by a hash of the key
over the whole table; prediction reads every text in full. A text that is null
or has no letter is ``und`` with score 0, and is not learned from. The score is
the confidence of the closest decision that the winner took part in.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import small_batches

FIT_ROWS = 1000
#: Language families by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
CLASSES = 48


class Machines(NamedTuple):
    """Sorted class names and, for each pair of them, weights whose sign picks one."""

    names: tuple[str, ...]
    weights: dict[tuple[int, int], np.ndarray]


class LanguageModel(NamedTuple):
    families: Machines
    languages: dict[str, Machines]


def byte_classes() -> np.ndarray:
    """Class of each byte: 0 for non-letters, 1-26 for letters, the rest for other UTF-8 bytes."""
    out = np.zeros(256, np.int64)
    for i in range(26):
        out[65 + i] = out[97 + i] = i + 1
    out[128:] = 27 + np.arange(128) % (CLASSES - 27)
    return out


def pair_profiles(raw: np.ndarray, at: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Square roots of the shares of each pair of successive byte classes, one row per text."""
    n = len(at) - 1
    out = np.zeros((n, CLASSES * CLASSES), np.float32)
    for i in range(n):
        c = classes[raw[at[i]:at[i + 1]]]
        if len(c) > 1:
            count = np.bincount(c[:-1] * CLASSES + c[1:], minlength=CLASSES * CLASSES)
            count[0] = 0
            out[i] = np.sqrt(count / max(1, count.sum()))
    return out


def _machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 120) -> np.ndarray:
    """Linear support vector machine: squared hinge loss by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    y = y.astype(np.float32)
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    rate = 1 / (2 * float((weight * (x * x).sum(axis=1)).sum()) + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - np.float32(rate) * (np.float32(penalty) * ahead - 2 * (weight * slack * y) @ x)
        ahead = new + np.float32(i / (i + 3)) * (new - w)
        w = new
    return w


def _machines(x: np.ndarray, names: np.ndarray) -> Machines:
    classes = tuple(sorted(set(names)))
    weights = {}
    for a, b in combinations(range(len(classes)), 2):
        rows = (names == classes[a]) | (names == classes[b])
        weights[a, b] = _machine(x[rows], np.where(names[rows] == classes[a], 1.0, -1.0))
    return Machines(classes, weights)


def _vote(x: np.ndarray, machines: Machines) -> tuple[np.ndarray, np.ndarray]:
    """Winner's index and the least margin by which it won or lost a decision."""
    k = len(machines.names)
    margin = np.full((len(x), k, k), np.inf)
    for (a, b), w in machines.weights.items():
        margin[:, a, b] = x @ w[:-1] + w[-1]
        margin[:, b, a] = -margin[:, a, b]
    total = np.where(np.isfinite(margin), np.sign(margin) + 0.01 * np.tanh(np.where(np.isfinite(margin), margin, 0)), 0).sum(axis=2)
    best = total.argmax(axis=1)
    return best, margin[np.arange(len(x)), best].min(axis=1)


def fit(labelled: DataFrame, key: str, text: str, lang: str, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from rows with a language and a text that has a letter."""
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = known.groupBy(lang).count().collect()
    if not counts:
        return LanguageModel(Machines((), {}), {})
    shares = F.create_map(*[F.lit(v) for r in counts for v in (r[0], 1e6 * fit_rows / r[1])])
    picked = known.where((F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < shares[F.col(lang)])
                         & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = byte_classes()
        for batch, raw, at in small_batches(batches):
            rows = [r.tobytes() for r in pair_profiles(raw, at, classes)]
            yield pa.record_batch([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "profile"])

    rows = picked.mapInArrow(profiles, "lang string, profile binary").orderBy("lang", "profile").collect()
    if not rows:
        return LanguageModel(Machines((), {}), {})
    x = np.stack([np.frombuffer(r.profile, np.float32) for r in rows])
    langs = np.array([r.lang for r in rows])
    families = np.array([FAMILY_OF.get(v, v) for v in langs])
    return LanguageModel(_machines(x, families),
                         {f: _machines(x[families == f], langs[families == f]) for f in sorted(set(families))})


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for each text."""

    def languages(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classes = byte_classes()
        for column in columns:
            names, scores = [], [np.zeros(0)]
            for _, raw, at in small_batches([pa.record_batch([column], ["text"])]):
                x = pair_profiles(raw, at, classes)
                family, sure = _vote(x, model.families)
                name = np.empty(len(x), object)
                for i, f in enumerate(model.families.names):
                    rows = np.flatnonzero(family == i)
                    if len(rows):
                        best, margin = _vote(x[rows], model.languages[f])
                        name[rows] = np.array(model.languages[f].names, object)[best]
                        sure[rows] = np.minimum(sure[rows], margin)
                names.extend(name)
                scores.append(1 / (1 + np.exp(-2 * np.clip(sure, -15, 15))))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                             ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model.families.names:
        return unknown
    found = F.arrow_udf(languages, "lang string, score double").asNondeterministic()(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)
