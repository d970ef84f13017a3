"""Remove passages that stand earlier in the corpus: exact substring deduplication.

Documents are cut into blocks of ascending doc_id. Each block writes a sparse partition
sketch of its word windows, the sketches are merged by range of counters, and each block
learns which of its counters other blocks share. The counters overestimate, so no repeat
is lost; only windows whose counter is shared are then compared exactly. Nothing that
grows with the corpus is broadcast or collected."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import with_blocks
from salesmart.llm.text import Words, in_order, window_prints, words_of

SKETCH = "slice int, block int, cells binary"
SHARED = "slice int, block int, shared binary"
WINDOWS = "slice int, block int, prints binary, checks binary"
EARLIER = "block int, prints binary"


def _pack(cells: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as steps, low bytes first and apart, which compresses well."""
    return np.diff(cells, prepend=cells.dtype.type(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint64).astype(np.uint32)


class _Sketch:
    """A count-min row of ``2**(slice_bits + cell_bits)`` counters, dealt out in slices. It is
    stored sparsely, so one very wide row serves better than several narrow ones."""

    def __init__(self, slice_bits: int, cell_bits: int):
        self.slice_bits, self.cell_bits = slice_bits, cell_bits

    def slices(self, prints: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Per slice of ascending fingerprints: its number, its place and each one's counter."""
        cuts = (np.arange(1, 1 << self.slice_bits, dtype=np.uint64) << np.uint64(64 - self.slice_bits)
                if self.slice_bits else np.zeros(0, np.uint64))
        at = np.concatenate([[0], np.searchsorted(prints, cuts), [len(prints)]])
        for i in np.flatnonzero(np.diff(at)):
            place = slice(at[i], at[i + 1])
            cell = (prints[place] >> np.uint64(64 - self.slice_bits - self.cell_bits)) & np.uint64((1 << self.cell_bits) - 1)
            yield int(i), place, cell.astype(np.uint32)


def _windows(table: pa.Table, length: int) -> tuple[Words, np.ndarray, np.ndarray]:
    words = words_of(table["text"])
    prints, at = window_prints(words, length)
    return words, prints, at


def _merge(table: pa.Table) -> pa.Table:
    """Add up one slice of all partition sketches; tell each block which counters reach two."""
    cells = [_unpack(c.as_py()) for c in table["cells"]]
    sizes = [len(c) for c in cells]
    every = np.concatenate(cells)
    order = np.argsort(every, kind="stable")
    same = every[order][1:] == every[order][:-1]
    shared = np.zeros(len(every), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    parts = np.split(shared, np.cumsum(sizes)[:-1])
    return pa.table({"slice": table["slice"], "block": table["block"],
                     "shared": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def _settle(table: pa.Table) -> pa.Table:
    """Group one slice's candidate windows exactly; each block gets those an earlier block has."""
    prints = [np.frombuffer(p.as_py(), np.uint64) for p in table["prints"]]
    checks = np.concatenate([np.frombuffer(p.as_py(), np.uint64) for p in table["checks"]])
    block = np.repeat(table["block"].to_numpy(), [len(p) for p in prints])
    every = np.concatenate(prints)
    order = np.lexsort((block, checks, every))
    again = np.zeros(len(every), bool)
    again[1:] = (every[order][1:] == every[order][:-1]) & (checks[order][1:] == checks[order][:-1])
    late = order[again]
    late = late[np.argsort(block[late], kind="stable")]
    names, first = np.unique(block[late], return_index=True)
    return pa.table({"block": pa.array(names, pa.int32()),
                     "prints": pa.array([p.tobytes() for p in np.split(every[late], first[1:])][: len(names)], pa.binary())})


def remove_repeated_passages(docs: DataFrame, length: int = 20, block_bytes: int = 8 << 20, cell_bits: int = 26) -> DataFrame:
    """Remove every word of ``docs(doc_id, text)`` covered by a window of ``length`` words that
    also starts earlier: in a smaller doc_id, or earlier in the same document.

    Returns ``doc_id, text, n_words, n_removed``, where ``text`` holds the kept words joined
    by one space. Words are what ASCII white space separates; windows are judged on the
    input. Null and empty texts have no words and give an empty text. A null doc_id counts as
    the smallest. Rows that share a doc_id are read in order of their texts, the first as
    the earlier. Other columns are ignored.

    ``block_bytes`` bounds a task's memory; larger blocks mean fewer, fuller sketches, so
    raise it with the corpus. A window of a third of all documents is sent once per block."""
    # Some four million windows, at about six bytes a word, to a slice.
    total, = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    sketch = _Sketch(max(4, (total // (6 * (4 << 20))).bit_length()), cell_bits)
    blocks = with_blocks(docs.select("doc_id", "text"), block_bytes).groupBy("block")

    def write_sketch(key: tuple, table: pa.Table) -> pa.Table:
        prints = np.unique(_windows(in_order(table, "doc_id", "text"), length)[1])
        rows = [(i, key[0].as_py(), _pack(np.unique(cell))) for i, _, cell in sketch.slices(prints)]
        return pa.table(dict(zip(("slice", "block", "cells"), map(list, zip(*rows)))) if rows else
                        {"slice": [], "block": [], "cells": []},
                        schema=pa.schema([("slice", pa.int32()), ("block", pa.int32()), ("cells", pa.binary())]))

    def candidates(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        shared = dict(zip(replies["slice"].to_pylist(), replies["shared"].to_pylist()))
        words, prints, _ = _windows(in_order(table, "doc_id", "text"), length)
        checks = window_prints(words, length, seed=1)[0]
        prints, first = np.unique(prints, return_index=True)
        out: dict[str, list] = {"slice": [], "block": [], "prints": [], "checks": []}
        for i, place, cell in sketch.slices(prints):
            own, which = np.unique(cell, return_inverse=True)
            use = np.unpackbits(np.frombuffer(shared[i], np.uint8), count=len(own)).astype(bool)[which]
            if use.any():
                for k, v in zip(out, (i, key[0].as_py(), prints[place][use].tobytes(), checks[first[place][use]].tobytes())):
                    out[k].append(v)
        return pa.table(out, schema=pa.schema([("slice", pa.int32()), ("block", pa.int32()),
                                               ("prints", pa.binary()), ("checks", pa.binary())]))

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        table = in_order(table, "doc_id", "text")
        words, prints, at = _windows(table, length)
        earlier = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(p.as_py(), np.uint64) for p in replies["prints"])]))
        late = np.zeros(len(prints), bool)
        if len(earlier):
            late = earlier[np.minimum(np.searchsorted(earlier, prints), len(earlier) - 1)] == prints
        order = np.argsort(prints, kind="stable")
        late[order[1:][prints[order][1:] == prints[order][:-1]]] = True
        edge = np.zeros(len(words.prints) + 1, np.int64)
        np.add.at(edge, at[late], 1)
        np.add.at(edge, at[late] + length, -1)
        kept = np.cumsum(edge[:-1]) == 0
        texts, removed = [], []
        for text, a, b in zip(table["text"], words.first[:-1], words.first[1:]):
            own, parts = kept[a:b], (text.as_py() or "").encode().split()
            gone = len(own) - int(own.sum())
            texts.append(b" ".join(compress(parts, own.tolist()) if gone else parts))
            removed.append(gone)
        return pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    shared = blocks.applyInArrow(write_sketch, SKETCH).groupBy("slice").applyInArrow(_merge, SHARED)
    repeated = blocks.cogroup(shared.groupBy("block")).applyInArrow(candidates, WINDOWS)
    earlier = repeated.groupBy("slice").applyInArrow(_settle, EARLIER)
    return blocks.cogroup(earlier.groupBy("block")).applyInArrow(
        remove, "doc_id long, text string, n_words long, n_removed long")
