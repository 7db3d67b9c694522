"""Pack token sequences so that attention costs are balanced and padding is nil.

Texts are tokenised in full and cut into sequences of at most ``window`` tokens.
Runs of ``window`` tokens fill sequences of their own. What is left of each text
is packed by cost: a piece of ``n`` tokens costs ``n + n * n / window``, linear
work plus attention, and pieces go, longest first, to the cheapest sequence with
room. When none has room, the piece is cut to fill the emptiest one. The tokens
that do not fill a whole sequence form shorter ones whose lengths are powers of
two, so no sequence needs padding.

Each task packs the texts it reads, so nothing is shuffled. Full sequences are passed
on at once and the rests in groups of ``GROUP_TOKENS`` tokens, so its memory is
bounded. A null text counts as empty; an empty
text is its end token alone. Repeated rows are packed once each. Sequence ids
are unique over the whole result.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WordCutter, ranges, small_batches

WINDOW = 2048
GROUP_TOKENS = 500_000
SLICE_BYTES = 500_000       # text bytes encoded at a time
CACHED_UNITS = 200_000      # different words that a task remembers
CACHED_IDS = 2_000_000      # and their token ids
#: Strings that stand for a token of their own.
SPECIAL = {"<|endoftext|>": 50256}
#: UTF-8 codes, in three bytes, of white space.
WIDE_SPACES = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
#: Split pattern that belongs to the byte-level vocabularies of 50k tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Token ids of whole texts; each different word is encoded once.

    The split pattern never joins a word to the white space after it, so a text's
    ids are those of its words, each with the white space before it. Texts with other
    white space than ASCII, which can join what follows, and those with a ``special``
    string are encoded whole.
    """

    def __init__(self, ranks: str, special: dict[str, int] = SPECIAL):
        vocabulary = {base64.b64decode(a): int(b) for a, b in (x.split() for x in ranks.splitlines() if x)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=special)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)
        self.cutter = WordCutter(lower=False)
        self.special = [x.encode() for x in special]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)    # keys of the encoded words, ascending
        self.slots = np.zeros(0, np.int64)     # and where their ids are
        self.counts = [np.zeros(0, np.int64)]
        self.ids = [np.zeros(0, np.uint32)]

    def encode(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's first position in them."""
        if len(self.known) > CACHED_UNITS or len(self.ids[0]) > CACHED_IDS:
            self._forget()
        starts, ends, keys, whole, first = self._units(raw, at)
        different, where, back = np.unique(keys, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, different)
        slot = np.append(self.slots, -1)[place]
        slot[np.append(self.known, np.uint64(0))[place] != different] = -1
        new = np.flatnonzero(slot < 0)
        if len(new):
            # Units that white space opens come first: they can be encoded as one long text.
            begin, end = starts[where[new]], ends[where[new]]
            joined = self.cutter.space[raw[begin]] & ~self.cutter.space[raw[end - 1]] & ~whole[where[new]]
            order = np.argsort(~joined, kind="stable")
            slot[new[order]] = len(self.known) + np.arange(len(new))
            self.known, self.slots = (np.insert(old, place[new], more[new]) for old, more in ((self.known, different), (self.slots, slot)))
            begin, end = begin[order], end[order]
            self._learn(raw, begin, end, int(joined.sum()))
        counts, ids = np.concatenate(self.counts), np.concatenate(self.ids)
        self.counts, self.ids = [counts], [ids]
        unit = slot[back]
        total = np.concatenate([[0], np.cumsum(counts[unit])])
        return ids[ranges((np.cumsum(counts) - counts)[unit], counts[unit])], total[first]

    def _units(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Starts, ends and keys of words with the white space before them, which are whole texts, and each text's first."""
        words = self.cutter.cut(raw, at)
        text = np.repeat(np.arange(len(at) - 1), np.diff(words.at))
        starts = np.concatenate([[0], words.ends[:-1]]) if len(text) else words.starts
        starts = np.maximum(starts, at[text])
        gap = words.starts - starts
        kind = np.where(gap == 1, raw[np.maximum(words.starts - 1, 0)] if len(text) else 0, 0).astype(np.uint64)
        for i in np.flatnonzero(gap > 1):
            kind[i] = self._gap(raw[starts[i]:words.starts[i]])
        keys = words.prints + kind * np.uint64(0xD1342543DE82EF95)
        ends = words.ends
        # White space at the end of a text is a unit of its own.
        last = np.where(np.diff(words.at) > 0, words.ends[words.at[1:] - 1] if len(text) else 0, at[:-1])
        tail = np.flatnonzero(last < at[1:])
        whole = np.zeros(len(text), bool)
        odd = self._odd_texts(raw, at)
        if len(tail) or len(odd):
            tail = np.setdiff1d(tail, odd)
            stay = ~np.isin(text, odd)
            more = [self._gap(raw[last[i]:at[i + 1]]) for i in tail] + [self._gap(raw[at[i]:at[i + 1]]) for i in odd]
            text = np.concatenate([text[stay], tail, odd])
            order = np.argsort(text, kind="stable")
            text = text[order]
            starts = np.concatenate([starts[stay], last[tail], at[odd]])[order]
            ends = np.concatenate([ends[stay], at[tail + 1], at[odd + 1]])[order]
            keys = np.concatenate([keys[stay], np.array(more, np.uint64) * np.uint64(0xD1342543DE82EF95)])[order]
            whole = np.isin(text, odd)
        return starts, ends, keys, whole, np.searchsorted(text, np.arange(len(at)))

    @staticmethod
    def _gap(piece: np.ndarray) -> int:
        """Key of a stretch of text, apart from the bytes that stand for single spaces."""
        return int.from_bytes(blake2b(piece, digest_size=8).digest()) | 256

    def _odd_texts(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Texts with white space outside ASCII or a special string."""
        lead = np.flatnonzero((raw == 0xC2) | ((raw >= 0xE1) & (raw <= 0xE3)))
        code = np.zeros(len(lead), np.int64)
        for i in range(3):
            code = code << 8 | raw[np.minimum(lead + i, len(raw) - 1)]
        odd = [lead[np.isin(code, WIDE_SPACES) | np.isin(code >> 8, (0xC285, 0xC2A0))]]
        text = raw.tobytes()
        for mark in self.special:
            odd.append([x.start() for x in re.finditer(re.escape(mark), text)])
        return np.unique(np.searchsorted(at, np.concatenate(odd).astype(np.int64), "right") - 1)

    def _learn(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, joined: int) -> None:
        """Encode new units, the first ``joined`` of them as one text."""
        sizes = ends - starts
        text = raw[ranges(starts[:joined], sizes[:joined])].tobytes().decode()
        found = np.asarray(self.encoding.encode_ordinary(text), np.uint32)
        stops = np.searchsorted(np.cumsum(self.token_bytes[found]), np.cumsum(sizes[:joined])) + 1
        others = [np.asarray(self.encoding.encode(raw[a:b].tobytes().decode(), allowed_special="all"), np.uint32)
                  for a, b in zip(starts[joined:], ends[joined:])]
        self.counts += [np.diff(stops, prepend=0), np.array([len(x) for x in others], np.int64)]
        self.ids += [found, *others]


def assign(lengths: list[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pack pieces by balanced cost; returns (piece, start, length, sequence, offset).

    The sequences hold exactly the sum of ``lengths``: all but the last few are
    ``window`` long, the last ones have lengths that are powers of two.
    """
    total = sum(lengths)
    rooms = [window] * (total // window) + [1 << b for b in range(window.bit_length(), -1, -1) if total % window >> b & 1]
    room, used = np.array(rooms, np.int64), np.zeros(len(rooms), np.int64)
    cost = np.zeros(len(rooms))
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    placed = []
    while waiting:
        n, piece, start = heapq.heappop(waiting)
        n = -n
        fits = np.where(room >= n, cost, np.inf)
        to = int(fits.argmin())
        if fits[to] == np.inf:
            to = int(room.argmax())
            part = int(room[to])
            heapq.heappush(waiting, (part - n, piece, start + part))
            n = part
        placed.append((piece, start, n, to, int(used[to])))
        used[to] += n
        room[to] -= n
        cost[to] += n + n * n / window
    return placed


def _piece_rows(keys: pa.Array, ids: np.ndarray, at: np.ndarray, start: np.ndarray, length: np.ndarray, doc_tokens: np.ndarray,
                sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    """One row per piece; piece ``i`` has the ids from ``ids[at[i]]`` on."""
    limits = np.concatenate([[0], np.cumsum(4 * length)]).astype(np.int32)
    own = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(limits), pa.py_buffer(ids[ranges(at, length)])])
    columns = {"key": keys, "start": start, "length": length, "ids": own, "doc_tokens": doc_tokens, "sequence_id": sequence, "offset": offset}
    return pa.record_batch(columns)


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks_path: str | None = None,
         end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers. A text's
    ids end with ``end_id``. ``ranks_path`` names a file of token ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks.value)
        sequence = TaskContext.get().partitionId() << 40
        rests, size = [], 0

        def packed() -> pa.RecordBatch:
            keys = pa.concat_arrays([r[0] for r in rests])
            ids, begin, length, total = (np.concatenate(x) for x in list(zip(*rests))[1:])
            piece, start, n, to, offset = np.array(assign(length.tolist(), window), np.int64).reshape(-1, 5).T
            return _piece_rows(keys.take(pa.array(piece)), ids, (np.cumsum(length) - length)[piece] + start, begin[piece] + start, n,
                               total[piece], sequence + to, offset)

        for batch, raw, at in small_batches(batches, limit=SLICE_BYTES):
            ids, first = encoder.encode(raw, at)
            ids = np.insert(ids, first[1:], np.uint32(end_id))
            first = first + np.arange(len(first))
            total = np.diff(first)
            full, keys = total // window, batch.column("key")
            owner, start = np.repeat(np.arange(len(total)), full), ranges(np.zeros_like(full), full) * window
            yield _piece_rows(keys.take(pa.array(owner)), ids, first[owner] + start, start, np.full(len(owner), window), total[owner],
                              sequence + np.arange(len(owner)), np.zeros(len(owner), np.int64))
            sequence += len(owner)
            left = np.flatnonzero(total % window)
            begin, length = (full * window)[left], (total % window)[left]
            rests.append((keys.take(pa.array(left)), ids[ranges(first[left] + begin, length)], begin, length, total[left]))
            size += int(length.sum())
            if size >= GROUP_TOKENS:
                yield packed()
                sequence += size // window + window.bit_length()
                rests, size = [], 0
        if rests:
            yield packed()

    schema = f"key {dict(rows.dtypes)['key']}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pieces, schema).withColumnRenamed("key", key)
