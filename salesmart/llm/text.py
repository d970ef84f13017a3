"""Words and word sequences of whole texts as 64-bit fingerprints, computed in numpy on
the raw UTF-8 bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_WORD_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_CHUNK = 1 << 18


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low: high + 1] = True
    return table


#: Bytes that end a word: white space only, or every ASCII sign but letters and digits.
WHITE_SPACE = _separators((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Blanks within a line, and the signs and line ends that no phrase runs across: .,;:!?
BLANK = _separators((0x09, 0x09), (0x20, 0x20))
PHRASE_END = _separators((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of several texts: word ``i`` is ``data[starts[i]:ends[i]]``, and the words
    of text ``r`` are numbers ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    prints: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_pair(base: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(int(needed).bit_length(), 19)
    return _powers(base, size), _powers(pow(base, -1, 1 << 64), size)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_string()).combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def by_bytes(batch: pa.RecordBatch, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of ``text`` each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 8)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def in_order(table: pa.Table, *columns: str) -> pa.Table:
    """The rows in ascending order of ``columns``, nulls first, as Spark sorts."""
    keys = [(c, "ascending") for c in columns]
    return table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_start"))


def words_of(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Split every text into words; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = np.diff(offsets) > 0
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _word_prints(data, starts, ends))


def _word_prints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial fingerprints from running sums, a cache-sized stretch at a time."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _CHUNK, "right")))
        part = data[base: ends[j - 1]]
        up, down = _power_pair(_BYTE_BASE, len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def window_prints(words: Words, length: int, whole_if_shorter: bool = False, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``length`` consecutive words, and the words at which one starts.

    A text of fewer words has no window or, with ``whole_if_shorter``, one of all its
    words. Two seeds give independent fingerprints of the same windows."""
    n, first = len(words.prints), words.first
    up, down = _power_pair(_WORD_BASES[seed], n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(words.prints + np.uint64(seed)) * up[:n], out=sums[1:])
    last = np.repeat(first[1:], words.counts)
    at = np.arange(n)
    valid = at + length <= last
    if whole_if_shorter:
        short = (words.counts > 0) & (words.counts < length)
        valid[first[:-1][short]] = True
    at = at[valid]
    end = np.minimum(at + length, last[valid])
    return mix((sums[end] - sums[at]) * down[at]), at
