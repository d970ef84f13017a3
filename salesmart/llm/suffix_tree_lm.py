"""Score texts with a probabilistic suffix tree over words, learned from the corpus.

The tree predicts the next word from the longest run of words before it that it has kept. It is
never in one place: blocks of documents send the runs of words they hold to be counted and get
the counts of all learned texts back. A context's divergence from the next shorter one is a sum
over its occurrences, so blocks send their parts of it in the same way and learn which contexts
stay. More text therefore gives more contexts, and no task holds more than a block or a slice."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import Words, window_prints, words_of

EDGE = np.uint64(1)  # stands before the first word and, as the end, after the last
UNIT = 8  # parts of a nat in which divergence is added up; whole numbers add up alike in any order
COUNTS = "slice int, block int, keys binary, counts binary"
GAINS = "slice int, block int, keys binary, gains binary"
REPLY = "slice int, block int, reply binary, tokens long, kinds long"


def _pack(values: np.ndarray, kind: str) -> bytes:
    """Compressed numbers, led by their size in bytes. Their first bytes go before all second ones and
    so on, which compresses well. Of signed ones the sign goes last, so that small ones have few bytes either way."""
    values, size = values.astype(kind), np.dtype(kind).itemsize
    if np.dtype(kind).kind == "i":
        values = (values << 1) ^ (values >> (8 * size - 1))
    planes = values.view(np.uint8).reshape(-1, size).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = pa.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8], "little"), codec="zstd")
    values = np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(f"<u{size}").ravel()
    if np.dtype(kind).kind == "i":
        return (values >> 1).astype(kind) ^ -(values & 1).astype(kind)
    return values


def _pack_keys(keys: np.ndarray, bits: int) -> bytes:
    """Ascending fingerprints of ``bits`` bits as steps, which are small numbers."""
    return _pack(np.diff(keys >> np.uint64(64 - bits), prepend=np.uint64(0)), "<u8")


def _unpack_keys(packed: bytes) -> np.ndarray:
    """The packed fingerprints without the bits that they lack."""
    return np.cumsum(_unpack(packed, "<u8"), dtype=np.uint64)


def _first_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys >> np.uint64(64 - bits) << np.uint64(64 - bits)


class _Runs:
    """All runs of one to ``longest`` words in some texts, each text with an edge on both sides.

    ``keys[k]`` are the fingerprints of the runs of ``k + 1`` words, ascending, and ``at[k]`` says
    for each word which of them ends there. Single words have full fingerprints; longer runs
    make do with the first ``bits``, which are equal by chance for few."""

    def __init__(self, texts: pa.ChunkedArray, longest: int, bits: int):
        words = words_of(texts, lower=True)
        self.counts = words.counts + 2
        first = np.concatenate([[0], np.cumsum(self.counts)])
        prints, inner = np.full(first[-1], EDGE, np.uint64), np.ones(first[-1], bool)
        inner[first[:-1]] = inner[first[1:] - 1] = False
        prints[inner] = words.prints
        # Only the fingerprints are needed from here on; the letters would double what a task holds.
        none = np.zeros(0, np.int64)
        line = Words(none, none, none, first, prints)
        del words, inner
        self.keys: list[np.ndarray] = []
        self.at: list[np.ndarray] = []
        for length in range(1, longest + 1):
            found, start = window_prints(line, length)
            if length > 1:
                found = _first_bits(found, bits)
            keys, back = np.unique(found, return_inverse=True)
            at = np.full(first[-1], -1, np.int32)
            at[start + length - 1] = back
            self.keys.append(keys)
            self.at.append(at)
            del found, start, back
        del line, prints
        self.place = np.arange(first[-1], dtype=np.int32)
        self.place -= np.repeat(first[:-1].astype(np.int32), self.counts)


def _places(keys: np.ndarray, slices: int) -> list[slice]:
    """Where each of ``slices`` equal ranges of fingerprints lies in ascending ``keys``."""
    cuts = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)
    at = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(at, at[1:])]


def _sums(table: pa.Table, column: str, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's numbers added up by key over all blocks: the sums, which of them each entry has,
    and where each block's entries end."""
    keys = [_unpack_keys(k.as_py()) for k in table["keys"]]
    values = np.concatenate([_unpack(v.as_py(), kind) for v in table[column]])
    names, back = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(back, values, len(names)).astype(np.int64)
    return sums, back, np.cumsum([len(k) for k in keys])[:-1]


def _replies(table: pa.Table, replies: list[np.ndarray], kind: str, tokens: int = 0, kinds: int = 0) -> pa.Table:
    n = table.num_rows
    return pa.table({"slice": table["slice"], "block": table["block"], "reply": pa.array([_pack(r, kind) for r in replies], pa.binary()),
                     "tokens": pa.array(np.full(n, tokens)), "kinds": pa.array(np.full(n, kinds))})


def _count(table: pa.Table) -> pa.Table:
    """Tell each block how often the learned texts have its runs, and how many tokens and
    different tokens this slice has."""
    sums, back, ends = _sums(table, "counts", "<u4")
    return _replies(table, np.split(sums[back], ends), "<i8", int(sums.sum()), int((sums > 0).sum()))


class _Model:
    """What a block was told about its runs, and the chances that follow from it."""

    def __init__(self, runs: _Runs, replies: pa.Table, slices: int, weight: float):
        self.runs, self.weight, self.slices = runs, weight, slices
        numbers = replies["slice"].to_numpy()
        self._reply = {int(numbers[i]): i for i in range(len(numbers))}
        self._replies = replies
        self.totals = [self.reply(k, "<i8") for k in range(len(runs.keys))]
        single = numbers < slices
        self.tokens, kinds = (int(replies[c].to_numpy()[single].sum()) for c in ("tokens", "kinds"))
        self.size = self.tokens + kinds + 1

    def reply(self, part: int, kind: str) -> np.ndarray:
        """The answers to all keys of one part of the messages, in the order of the keys."""
        own = [self._reply[i] for i in range(part * self.slices, (part + 1) * self.slices) if i in self._reply]
        return np.concatenate([np.zeros(0, kind), *(_unpack(self._replies["reply"][i].as_py(), kind) for i in own)])

    def known(self) -> np.ndarray:
        return self.totals[0][self.runs.at[0]]

    def lengthen(self, k: int, chance: np.ndarray, here: np.ndarray, left_out: int = 0) -> np.ndarray:
        """The chance of each word ``here`` after the ``k`` words before it. Their own counts come
        first; ``chance``, after fewer words, has the ``weight`` of so many more occurrences."""
        seen = self.totals[k][self.runs.at[k][here]]
        context = self.totals[k - 1][self.runs.at[k - 1][here - 1]]
        longer = chance[here]
        longer *= self.weight
        longer += np.minimum(seen, context, out=seen) - left_out
        del seen
        longer /= context + (self.weight - left_out)
        return longer


def score_texts(docs: DataFrame, longest: int = 2, block_bytes: int = 8 << 20, weight: float = 5.0, least_gain: float = 2.0) -> DataFrame:
    """Score ``docs(doc_id, text, learn)``; rows with ``learn`` also teach the model.

    Words are what ASCII white space separates, with A-Z folded, and each text has one end.
    Returns per row ``learn``, ``n_tokens``, ``n_known`` (tokens that the learned texts have),
    ``train_tokens``, ``base_score`` (the log10 probability by single-token counts, one added to
    each) and ``score`` (that of the suffix tree, whose root is the same distribution).

    A context of up to ``longest`` words is kept if it predicts what follows it in the learned
    texts better than the shorter one does, by ``least_gain`` nats in all, where each occurrence is
    predicted from the others. That limit does not depend on the size of the corpus.

    Null texts are empty, ``learn`` null is false, repeated rows count each time, and other
    columns are ignored."""
    rows = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    total, = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(24, -(-total // block_bytes)))).cast("int")
    blocks = rows.withColumn("block", block).groupBy("block")
    slices = max(4, total // (6 << 20))  # a million words each, at about six bytes
    bits = min(64, total.bit_length() + 5)  # one in a hundred runs or so looks like another one

    def send(key: tuple, runs: _Runs, parts: list[tuple[int, np.ndarray, np.ndarray]], name: str, kind: str) -> pa.Table:
        out = [(part * slices + i, key[0].as_py(), _pack_keys(keys[place], 64 if part == 0 else bits), _pack(values[place], kind))
               for part, keys, values in parts for i, place in enumerate(_places(keys, slices))]
        return pa.table(dict(zip(("slice", "block", "keys", name), map(list, zip(*out)))),
                        schema=pa.schema([("slice", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), (name, pa.binary())]))

    def list_runs(key: tuple, table: pa.Table) -> pa.Table:
        runs = _Runs(table["text"], longest + 1, bits)
        learn = np.repeat(table["learn"].to_numpy(), runs.counts) & (runs.place > 0)
        return send(key, runs, [(k, keys, np.bincount(at[learn & (at >= 0)], minlength=len(keys)))
                                for k, (keys, at) in enumerate(zip(runs.keys, runs.at))], "counts", "<u4")

    def weigh_contexts(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        runs = _Runs(table["text"], longest + 1, bits)
        model = _Model(runs, replies, slices, weight)
        learn, parts = np.repeat(table["learn"].to_numpy(), runs.counts), []
        chance = np.maximum(model.known(), 1) / model.size
        for k in range(1, longest + 1):
            here = np.flatnonzero(learn & (runs.place >= k))
            longer = model.lengthen(k, chance, here, left_out=1)
            gain = np.bincount(runs.at[k - 1][here - 1], np.log(longer / chance[here]), len(runs.keys[k - 1]))
            chance[here] = longer
            often = model.totals[k - 1] > 1
            parts.append((longest + k, runs.keys[k - 1][often], np.rint(gain[often] * UNIT)))
        return send(key, runs, parts, "gains", "<i4")

    def judge(table: pa.Table) -> pa.Table:
        sums, back, ends = _sums(table, "gains", "<i4")
        return _replies(table, np.split(sums[back] >= least_gain * UNIT, ends), "|u1")

    def score(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        runs = _Runs(table["text"], longest + 1, bits)
        model = _Model(runs, replies, slices, weight)
        token = runs.place > 0
        doc = np.repeat(np.arange(table.num_rows, dtype=np.int32), runs.counts - 1)
        per_doc = lambda x: np.bincount(doc, x[token], minlength=table.num_rows)
        known = per_doc(model.known() > 0).astype(np.int64)
        chance = (model.known() + 1) / model.size
        base_score = per_doc(np.log10(chance))
        for k in range(1, longest + 1):
            kept = model.totals[k - 1] > 1
            kept[kept] = model.reply(longest + k, "|u1").astype(bool)
            here = np.flatnonzero(runs.place >= k)
            here = here[kept[runs.at[k - 1][here - 1]]]
            chance[here] = model.lengthen(k, chance, here)
        return pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()), "learn": table["learn"], "n_tokens": pa.array(runs.counts - 1, pa.int64()),
            "n_known": pa.array(known), "train_tokens": pa.array(np.full(table.num_rows, model.tokens), pa.int64()),
            "base_score": base_score, "score": per_doc(np.log10(chance))})

    counted = blocks.applyInArrow(list_runs, COUNTS).groupBy("slice").applyInArrow(_count, REPLY)
    kept = blocks.cogroup(counted.groupBy("block")).applyInArrow(weigh_contexts, GAINS).groupBy("slice").applyInArrow(judge, REPLY)
    return blocks.cogroup(counted.unionByName(kept).groupBy("block")).applyInArrow(
        score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
