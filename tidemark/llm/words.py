"""Words of whole text batches as NumPy arrays.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return), or other than the separators given, so a batch of texts is cut without a Python object for each word. Every
word gets a 64-bit fingerprint that depends on its bytes alone: a random value
per byte, weighted by powers of an odd number and summed modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
BLOCK = 1 << 17            # bytes hashed at a time, to stay in the processor's cache
SLICE_BYTES = 1_000_000    # text bytes handled at a time
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches to ``limit`` text bytes (one text at least); yields rows, bytes and offsets."""
    for batch in batches:
        raw, at = text_bytes(batch.column(batch.schema.get_field_index(text)))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            last = min(last, batch.num_rows)
            yield batch.slice(first, last - first), raw[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last


def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each text's range ``at[i]:at[i + 1]``; 0 for an empty one."""
    out = np.zeros(len(at) - 1, np.int64)
    full = np.flatnonzero(np.diff(at))
    if full.size:
        out[full] = np.add.reduceat(values, at[full], dtype=np.int64)
    return out


class Words(NamedTuple):
    """Fingerprint, first byte and end of each word; ``at`` is the first word of each text."""

    prints: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each range, one range after another."""
    stops = np.cumsum(sizes)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - (stops - sizes), sizes)


class WordCutter:
    """Cuts and fingerprints words; with ``lower``, letters A-Z count as a-z."""

    def __init__(self, lower: bool, separators: Iterable[int] = SPACES):
        with np.errstate(over="ignore"):
            self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
        if lower:
            self.values[65:91] = self.values[97:123]
        self.space = np.zeros(256, bool)
        self.space[list(separators)] = True
        self._grow(2 * BLOCK)

    def _grow(self, size: int) -> None:
        inverse = pow(_ODD, -1, 1 << 64)
        self.powers = np.cumprod(np.full(size, _ODD, np.uint64))
        self.inverses = np.cumprod(np.full(size, inverse, np.uint64))

    def cut(self, raw: np.ndarray, at: np.ndarray) -> Words:
        """Words of the texts that lie one after another in ``raw``, cut at ``at``."""
        size = len(raw)
        border = np.zeros(size + 1, bool)
        border[at] = True
        space = self.space[raw]
        prints, starts, ends, begin = [], [], [], 0
        while begin < size:
            end = self._end(border, space, begin, size)
            s = space[begin:end]
            before = border[begin:end].copy()
            before[0] = True
            before[1:] |= s[:-1]
            after = np.append(border[begin + 1:end], True)
            after[:-1] |= s[1:]
            first = np.flatnonzero(before & ~s)
            last = np.flatnonzero(after & ~s) + 1
            total = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(self.values[raw[begin:end]] * self.powers[:end - begin], out=total[1:])
            prints.append(mix((total[last] - total[first]) * self.inverses[first]))
            starts.append(first + begin)
            ends.append(last + begin)
            begin = end
        if not starts:
            none = np.zeros(0, np.int64)
            return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64))
        start = np.concatenate(starts)
        return Words(np.concatenate(prints), start, np.concatenate(ends), np.searchsorted(start, at))

    def _end(self, border: np.ndarray, space: np.ndarray, begin: int, size: int) -> int:
        """End of the block from ``begin``, where no word runs on."""
        end = begin + BLOCK
        if end >= size:
            return size
        free = np.flatnonzero(border[begin + 1:end + 1] | space[begin + 1:end + 1])
        if free.size:
            return begin + 1 + int(free[-1])
        while end < size and not (border[end] or space[end]):
            step = min(size, end + BLOCK)
            free = np.flatnonzero(border[end:step] | space[end:step])
            end = end + int(free[0]) if free.size else step
        if end - begin > len(self.powers):
            self._grow(2 * (end - begin))
        return end


def combine(prints: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of each window of ``width`` successive fingerprints."""
    size = max(0, len(prints) - width + 1)
    total = np.zeros(size, np.uint64)
    for i in range(width):
        total = total * np.uint64(_ODD) + prints[i:i + size]
    return mix(total)
