"""Quality classifier that compares compressed sizes.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is compressed with both, in short pieces so that the
dictionary matters throughout. The text resembles the class whose dictionary
makes it smaller: the difference of the two sizes over the text's length is
calibrated to a probability by a logistic curve, beside the text's mean
compressed size per byte, which shows how much the text repeats itself.

Fitting reads at most about ``FIT_ROWS`` labelled texts per class, each of up to
``FIT_CHARS`` characters, picked by a hash of the key over the whole table.
Scoring reads every text in full. A null text counts as empty; an empty text has
no evidence and gets the share of good rows among the labelled ones. Rows
without a label, or whose text is null, are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import small_batches

FIT_ROWS = 2000
FIT_CHARS = 65_536
DICTIONARY_BYTES = 1 << 17
EXCERPT_BYTES = 512
PIECE_BYTES = 2048
LEVEL = 3


class CompressionModel(NamedTuple):
    """Both dictionaries, the logistic weights and the share of good labels."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]
    prior: float


def _dictionary(texts: list[bytes], seed: int) -> bytes:
    """Excerpts from random places of ``texts``, one after another."""
    rng = np.random.default_rng(seed)
    parts, size = [], 0
    for text in texts:
        at = int(rng.integers(max(1, len(text) - EXCERPT_BYTES)))
        parts.append(text[at:at + EXCERPT_BYTES])
        size += len(parts[-1])
        if size >= DICTIONARY_BYTES:
            break
    return b"".join(parts)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=LEVEL)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data)


def _features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: size difference per byte (positive: nearer to good) and mean size per byte."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        g = b = 0
        for at in range(0, len(text), PIECE_BYTES):
            piece = text[at:at + PIECE_BYTES]
            g += len(by_good.compress(piece))
            b += len(by_bad.compress(piece))
        out[i] = (b - g, (b + g) / 2)
        out[i] /= max(1, len(text))
    return out


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small penalty, by Newton steps on scaled features."""
    scale = np.maximum(x.std(axis=0), 1e-9)
    z = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(3),
                               z.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w[0] / scale[0], w[1] / scale[1], w[2]


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, fit_rows: int = FIT_ROWS) -> CompressionModel:
    """Learn from texts whose ``label``, in ``labels`` by key, is 1 (good) or 0 (bad)."""
    known = labels.where(F.col(label).isin(0, 1))
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    total = sum(counts.values())
    if not total:
        return CompressionModel(b"", b"", (0.0, 0.0, 0.0), 0.5)
    pick = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000))
    share = F.when(F.col(label) == 1, 1e6 * fit_rows / counts.get(1, 1)).otherwise(1e6 * fit_rows / counts.get(0, 1))
    # Keys are picked first: at most so many that they can be broadcast, and no text is shuffled.
    picked = known.where(pick < share).select(key, label).limit(2 * fit_rows + 1000)
    rows = (docs.join(F.broadcast(picked), key).where(F.length(text) <= FIT_CHARS)
            .select(pick.alias("pick"), F.col(text).alias("text"), F.col(label).alias("label"))
            .orderBy("pick", "text").limit(2 * fit_rows + 1000).collect())
    classes = {k: [r.text.encode() for r in rows if r.label == k] for k in (0, 1)}
    # Even rows make the dictionaries, odd rows the curve: a text never meets an excerpt of itself.
    good, bad = (_dictionary(classes[k][::2], k) for k in (1, 0))
    rest = [(x, k) for k in (0, 1) for x in classes[k][1::2]]
    prior = counts.get(1, 0) / total
    if len({k for _, k in rest}) < 2:
        return CompressionModel(good, bad, (0.0, 0.0, float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))), prior)
    weights = _calibrate(_features([x for x, _ in rest], good, bad), np.array([k for _, k in rest], float))
    return CompressionModel(good, bad, tuple(float(w) for w in weights), prior)


def score(text: Column, model: CompressionModel) -> Column:
    """Probability, 0 to 1, that a text is good."""

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slope, density, base = model.weights
        for column in columns:
            found = [np.zeros(0)]
            for _, raw, at in small_batches([pa.record_batch([column], ["text"])]):
                texts = [raw[at[i]:at[i + 1]].tobytes() for i in range(len(at) - 1)]
                x = _features(texts, model.good, model.bad)
                p = 1 / (1 + np.exp(-np.clip(slope * x[:, 0] + density * x[:, 1] + base, -30, 30)))
                found.append(np.where(np.diff(at) == 0, model.prior, p))
            yield pa.array(np.concatenate(found))

    return F.arrow_udf(scores, "double").asNondeterministic()(text)
