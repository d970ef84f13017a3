"""Token ids as framed binary records, with a separate offset index for shuffled reads.

A record is its payload's length (8 bytes), a masked checksum of that length (4), the payload,
and a masked checksum of the payload (4), all little-endian. The payload holds a document's
ids in two bytes each, or in four if the vocabulary needs them. The checksums are CRC-32,
rotated and shifted, so that a checksum stored inside checked data stays harmless."""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.text import by_bytes
from salesmart.session import scratch_path

HEAD, TAIL = 12, 4
INDEX = "part int, file string, offset long, length long, width int, doc_id long, n_tokens long, before long"
_SPACES = re.compile(r" \s")
_BREAK = re.compile(r" (?=\S)")


def _mask(checksum: int) -> int:
    return (((checksum >> 15) | (checksum << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", _mask(zlib.crc32(size))), payload, struct.pack("<I", _mask(zlib.crc32(payload)))))


def unframe(record: bytes) -> bytes:
    """The payload of one whole record; a damaged record raises ``ValueError``."""
    payload = record[HEAD:-TAIL]
    if len(record) < HEAD + TAIL or struct.pack("<QI", len(payload), _mask(zlib.crc32(record[:8]))) != record[:HEAD]:
        raise ValueError("a record's length is damaged")
    if struct.pack("<I", _mask(zlib.crc32(payload))) != record[-TAIL:]:
        raise ValueError("a record's ids are damaged")
    return payload


class WordTokenizer:
    """Encodes whole texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer begins a new piece at every space before a visible sign, so a text's ids
    are those of its parts cut there, in order. The ids of up to about ``max_words`` parts
    that a call met more than once are kept for the next."""

    def __init__(self, definition: str, max_words: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor share its cores
        from tokenizers import Tokenizer
        self.tokenizer, self.max_words = Tokenizer.from_str(definition), max_words
        pieces = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(pieces.values(), default=0) + 1, bool)
        self.spaced[[i for piece, i in pieces.items() if "\u0120" in piece]] = True  # how byte-level models write a space
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, parts: list[str], at_once: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all parts, and where each part ends."""
        ids, sizes = [np.zeros(0, np.uint32)], [0]
        for i in range(0, len(parts), at_once):
            found = [f.ids for f in self.tokenizer.encode_batch_fast(parts[i: i + at_once], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.cumsum(sizes)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words after a space, many in a line. A space begins a piece, so the ids whose
        piece has one show where each word begins. Words with more spaces are encoded alone."""
        plain = np.array([len(w) > 1 and w.rfind(" ") == 0 for w in words], bool)
        lone, lone_ends = self._encode([words[i] for i in np.flatnonzero(~plain)])
        joined = [words[i] for i in np.flatnonzero(plain)]
        ids, _ = self._encode(["".join(joined[i: i + 512]) for i in range(0, len(joined), 512)], 32)
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(np.flatnonzero(self.spaced[ids]), append=len(ids))
        sizes[~plain] = np.diff(lone_ends)
        if len(lone_ends) > 1:
            is_plain, both = np.repeat(plain, sizes), np.empty(sizes.sum(), np.uint32)
            both[is_plain], both[~is_plain] = ids, lone
            ids = both
        return ids, np.concatenate([[0], np.cumsum(sizes)])

    def encode(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, ``end`` after each text, and where each text ends."""
        split = [_BREAK.split(t) if _SPACES.search(t) else t.split(" ") for t in texts]
        counts = np.array([len(s) - 1 for s in split], np.int64)
        coded = pa.array([part for s in split for part in s[1:]], pa.string()).dictionary_encode()
        words = [" " + w for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        index = coded.indices.to_numpy(zero_copy_only=False)
        if len(self.numbers) > self.max_words:
            self.numbers, self.ids, self.ends = {}, self.ids[:0], self.ends[:1]
        number = np.array([self.numbers.get(w, -1) for w in words], np.int64)
        new = np.flatnonzero(number < 0)
        ids, ends = self._encode_words([words[i] for i in new])
        word_begin, word_size = self.ends[number], self.ends[number + 1] - self.ends[number]
        word_begin[new], word_size[new] = len(self.ids) + ends[:-1], np.diff(ends)
        # The parts of all texts in order: a first part, the others, and the end.
        heads, head_ends = self._encode([s[0] for s in split])
        pool = np.concatenate([self.ids, ids, heads, np.array([end], np.uint32)])
        place = np.arange(len(texts)) + np.cumsum(counts + 1) - (counts + 1)
        begin = np.full(len(texts) + len(texts) + len(index), len(pool) - 1)
        size = np.ones(len(begin), np.int64)
        others = np.ones(len(begin), bool)
        others[place], others[place + counts + 1] = False, False
        begin[place], size[place] = len(self.ids) + len(ids) + head_ends[:-1], np.diff(head_ends)
        begin[others], size[others] = word_begin[index], word_size[index]
        # A word met once is mostly junk or a number, and not worth its memory.
        often = np.bincount(index, minlength=len(words))[new] > 1
        self.numbers.update(zip([words[i] for i in new[often]], range(len(self.numbers), len(words) + len(self.numbers))))
        self.ids = np.concatenate([self.ids, ids[np.repeat(often, np.diff(ends))]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.diff(ends)[often])])
        done = np.cumsum(size)
        return pool[np.repeat(begin - done + size, size) + np.arange(size.sum())], done[place + counts + 1]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One for all tasks of a worker, so that each goes on with the words of the last."""
    return WordTokenizer(definition)


def write_token_records(docs: DataFrame, definition: str, end: int, path: str | None = None, partitions: int | None = None,
                        order: Column | None = None) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write the ids, in ascending order of doc_id or of
    ``order``, to record files in ``path``, a folder that every executor reaches (by default a new one in the
    session's shared folder). ``definition`` is a tokenizer's JSON text; each document ends
    with the id ``end``.

    Returns the stored index: per document its ``file``, the record's ``offset`` and ``length``,
    and ``n_tokens``; ``part`` and ``before`` (ids written before it in its part) order the whole.
    A file counts only through the index, which Spark commits task by task: what a lost or
    repeated task wrote is never read.

    Null texts are empty and yield the end id alone, a null doc_id comes first, repeated rows
    are each written, other columns are ignored, and an empty table gives an empty index."""
    session = docs.sparkSession
    folder = (path or scratch_path(session, "records")).rstrip("/")
    parts = partitions or int(session.conf.get("spark.sql.shuffle.partitions"))
    shared = session.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        width = 2 if max(tokenizer.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        name, out, offset, before = f"part-{part:05d}-{uuid.uuid4().hex}.records", None, 0, 0
        for batch in (b for whole in batches for b in by_bytes(whole)):
            out = out or store.open_output_stream(f"{place}/{name}")
            ids, ends = tokenizer.encode([t or "" for t in batch["text"].to_pylist()], end)
            data = ids.astype(f"<u{width}").tobytes()
            starts = np.concatenate([[0], ends[:-1]])
            for a, b in zip((starts * width).tolist(), (ends * width).tolist()):
                out.write(frame(data[a:b]))
            length = (ends - starts) * width + HEAD + TAIL
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part), pa.int32()), pa.array([name] * n), pa.array(offset + np.cumsum(length) - length),
                 pa.array(length), pa.array(np.full(n, width), pa.int32()), batch["doc_id"].cast(pa.int64()),
                 pa.array(ends - starts), pa.array(before + starts)],
                ["part", "file", "offset", "length", "width", "doc_id", "n_tokens", "before"])
            offset, before = offset + int(length.sum()), before + int(ends[-1])
        if out:
            out.close()

    key, rows = "doc_id", docs.select("doc_id", "text")
    if order is not None:
        key, rows = "order", docs.select("doc_id", "text", order.alias("order"))
    ordered = rows.repartitionByRange(parts, key).sortWithinPartitions(key).select("doc_id", "text")
    index = stored(ordered.mapInArrow(write, INDEX), "record-index")
    return index.withColumn("file", F.concat(F.lit(folder + "/"), "file"))


def read_token_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, all or any selection in any order, and check them.

    Returns ``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all documents before
    this one among those listed parts, ``ids`` holds little-endian 32-bit numbers."""
    totals = index.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    starts = dict(zip((p for p, _ in totals), accumulate([0] + [n for _, n in totals])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            payloads = []
            for file, offset, length, width in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length", "width"))):
                if file != name:
                    store, place = fs.FileSystem.from_uri(file)
                    name, source = file, store.open_input_file(place)
                payload = unframe(source.read_at(length, offset))
                payloads.append(np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes())
            start = [starts[p] + b for p, b in zip(batch["part"].to_pylist(), batch["before"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(start, pa.int64()), pa.array([len(p) // 4 for p in payloads], pa.int64()),
                 pa.array(payloads, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
