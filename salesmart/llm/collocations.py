"""Phrases whose words stand together more often than apart, mined per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.text import BLANK, PHRASE_END, by_bytes, mix, words_of

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PENDING = 1_000_000  # fingerprints that a task counts at once


class Summary:
    """A Misra-Gries summary: which fingerprints may occur ``threshold`` times in what was added.

    When more than ``capacity`` are held, all counts fall by the largest one without a place. Each
    fall takes as much from more than ``capacity`` fingerprints, so with a capacity above
    mass / threshold all falls together stay below the threshold, and whatever is that frequent
    keeps a count. Should the mass turn out larger, the capacity grows instead."""

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.fallen = threshold, capacity, 0
        self.prints, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting, self.held = [], 0

    def add(self, prints: np.ndarray, counts: np.ndarray) -> None:
        """Take in counts of other fingerprints, which may repeat. They wait until there are more
        than the summary holds, so that small additions do not sort all of it each time."""
        self.waiting.append((prints, counts))
        self.held += len(prints)
        if self.held > 2 * self.capacity:
            self._merge()

    def _merge(self) -> None:
        prints = np.concatenate([self.prints, *(p for p, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.held = [], 0
        order = np.argsort(prints)
        prints, counts = prints[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])) if len(prints) else order
        self.prints, self.counts = prints[first], np.add.reduceat(counts, first) if len(first) else counts
        while len(self.counts) > self.capacity:
            fall = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.fallen + fall >= self.threshold:
                self.capacity *= 2
                continue
            self.fallen += fall
            keep = self.counts > fall
            self.prints, self.counts = self.prints[keep], self.counts[keep] - fall

    def frequent(self) -> np.ndarray:
        self._merge()
        return self.prints[self.counts + self.fallen >= self.threshold]


@dataclass
class Sieve:
    """A set of fingerprints as two bits for each; it may hold others too, but misses none.
    ``parts`` hash partitions own a stretch of ``stretch`` bits each."""

    parts: int
    stretch: int
    bits: np.ndarray

    @classmethod
    def empty(cls, parts: int, size: int) -> Sieve:
        stretch = 8 * max(1, size // parts)
        return cls(parts, stretch, np.zeros(parts * stretch // 8, np.uint8))

    def part_of(self, prints: np.ndarray) -> np.ndarray:
        return (prints >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)

    def places(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, other = prints & np.uint64(0xFFFFFFFF), prints * _STEP >> np.uint64(32)
        return low % np.uint64(self.stretch), other % np.uint64(self.stretch)

    def stretch_of(self, prints: np.ndarray) -> bytes:
        """The stretch that holds ``prints``, all of one part."""
        bits = np.zeros(self.stretch, bool)
        for place in self.places(prints):
            bits[place] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def holds(self, prints: np.ndarray) -> np.ndarray:
        start, found = self.part_of(prints) * np.uint64(self.stretch), True
        for place in self.places(prints):
            place = start + place
            found = found & (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


class Phrases:
    """All runs of up to ``longest`` words in a batch ``text, lang_print``: 64-bit ``prints`` of
    language and words, the words at which they ``starts`` and their ``lengths``."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        self.words = words = words_of(batch["text"], BLANK | PHRASE_END, lower=True)
        self.rows = np.repeat(np.arange(batch.num_rows), words.counts)
        # A word carries on the phrase if only blanks part it from the word before.
        ends = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum(PHRASE_END[words.data], out=ends[1:])
        joined = (self.rows[1:] == self.rows[:-1]) & (ends[words.starts[1:]] == ends[words.ends[:-1]])
        prints = mix(words.prints ^ batch["lang_print"].to_numpy().view(np.uint64)[self.rows])
        found, starts, whole = [prints], [np.arange(len(prints), dtype=np.int32)], np.ones(len(prints), bool)
        for more in range(1, longest):
            whole = whole[:-1] & joined[more - 1:]
            prints = mix(prints[:-1] * _STEP + words.prints[more:])
            starts.append(np.flatnonzero(whole).astype(np.int32))
            found.append(prints[whole])
        self.prints, self.starts = np.concatenate(found), np.concatenate(starts)
        self.lengths = np.repeat(np.arange(1, longest + 1, dtype=np.int32), [len(s) for s in starts])

    def written(self, which: np.ndarray) -> pa.Array:
        """The chosen phrases, their words joined by one space."""
        words = self.words
        inside = ~(BLANK | PHRASE_END)[words.data]
        offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        single = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(words.data[inside]))
        out = []
        for length in np.unique(self.lengths[which]):
            at = self.starts[which][self.lengths[which] == length]
            out.append(pc.binary_join_element_wise(*(single.take(pa.array(at + i)) for i in range(length)), pa.scalar(" ", pa.large_string())))
        return pa.concat_arrays(out).cast(pa.string()) if out else pa.array([], pa.string())


def _frequent(texts: DataFrame, threshold: int, longest: int, capacity: int, sieve_bytes: int) -> Sieve:
    """A sieve that holds every phrase of ``texts(text, lang_print)`` with ``threshold``
    occurrences. Tasks count their own phrases and send them to the hash partition of their
    fingerprint, which merges them into one summary, a message at a time."""
    size, = texts.agg(F.sum(F.octet_length("text"))).first()
    sieve = Sieve.empty(max(1, (size or 0) // (capacity * threshold)), sieve_bytes)

    def split(prints: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        prints = np.sort(np.concatenate(prints))
        first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])) if len(prints) else np.zeros(0, np.int64)
        counts = np.diff(first, append=len(prints))
        prints = prints[first]
        parts, cuts = np.unique(sieve.part_of(prints), return_index=True)
        for i in range(0, len(parts), 16):
            to = [*cuts[i + 1: i + 17], len(prints)][:len(parts[i: i + 16])]
            runs = list(zip(cuts[i: i + 16], to))
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts[i: i + 16].astype(np.int64)), pa.array([prints[a:b].tobytes() for a, b in runs], pa.binary()),
                 pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in runs], pa.binary())], ["part", "prints", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, held = [], 0
        for part in (p for batch in batches for p in by_bytes(batch, 1 << 20)):
            pending.append(Phrases(part, longest).prints)
            held += len(pending[-1])
            if held > _PENDING:
                yield from split(pending)
                pending, held = [], 0
        if held:
            yield from split(pending)

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(threshold, capacity)
        for batch in batches:
            for prints, counts in zip(batch["prints"], batch["counts"]):
                summary.add(np.frombuffer(prints.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.uint32))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([sieve.stretch_of(summary.frequent())], pa.binary())], ["part", "bits"])

    found = texts.mapInArrow(count, "part long, prints binary, counts binary").groupBy("part").applyInArrow(merge, "part long, bits binary")
    for r in found.collect():  # as large as the sieve
        at = r.part * sieve.stretch // 8
        sieve.bits[at: at + sieve.stretch // 8] = np.frombuffer(r.bits, np.uint8)
    return sieve


def count_phrases(docs: DataFrame, threshold: int, longest: int, capacity: int = 1 << 18, sieve_bytes: int = 16 << 20) -> DataFrame:
    """Exact counts of the phrases of up to ``longest`` words that occur ``threshold`` times in
    one language of ``docs(text, lang)``: ``lang, words, phrase, count``. A row of 0 words holds
    the language's number of words.

    A first pass summarises all phrases; a second one counts those that the summaries cannot
    rule out, by their text. ``capacity`` is how many fingerprints a hash partition holds. The
    sieve that tells them apart has a fixed size: with very many frequent phrases more rare ones
    are counted along, and none is lost."""
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_print"))
    sieve = _frequent(texts.select("text", "lang_print"), threshold, longest, capacity, sieve_bytes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in by_bytes(batch, 1 << 20)):
            phrases = Phrases(part, longest)
            hit = np.flatnonzero(sieve.holds(phrases.prints))
            _, first, counts = np.unique(phrases.prints[hit], return_index=True, return_counts=True)
            by_length = np.argsort(phrases.lengths[hit[first]], kind="stable")
            which, counts = hit[first][by_length], counts[by_length]
            yield pa.RecordBatch.from_arrays(
                [part["lang"].take(pa.array(phrases.rows[phrases.starts[which]])), pa.array(phrases.lengths[which], pa.int32()),
                 phrases.written(which), pa.array(counts, pa.int64())], ["lang", "words", "phrase", "count"])
            total = pa.table({"lang": part["lang"], "count": phrases.words.counts}).group_by("lang").aggregate([("count", "sum")])
            yield from total.select(["lang"]).append_column("words", pa.array([0] * len(total), pa.int32())) \
                .append_column("phrase", pa.array([""] * len(total))).append_column("count", total["count_sum"].cast(pa.int64())).to_batches()

    return texts.mapInArrow(count, "lang string, words int, phrase string, count long") \
        .groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count")).where(f"count >= {threshold} or words = 0")


def _runs(phrase: Column, words: Column) -> Column:
    """All shorter runs of two or more of a phrase's words."""
    split = F.split(phrase, " ")
    run = lambda size: F.transform(F.sequence(F.lit(1), words - size + 1), lambda at: F.array_join(F.slice(split, at, size), " "))
    return F.flatten(F.transform(F.sequence(F.lit(2), words - 1), run))


def mine_collocations(docs: DataFrame, threshold: int = 10, longest: int = 3, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words for each language of ``docs(text, lang)``.

    Returns ``lang, rank, phrase, count, left_count, right_count, total, score``. Phrases are runs of
    words, folded to lower case, not broken by ``.,;:!?`` or a line end, with ``threshold`` occurrences
    or more. The score, in millionths, is the phrase's count squared over the product of the counts
    of its two parts, at the cut where that is least; it is 1,000,000 if neither part stands
    elsewhere. A phrase is left out if ``covered`` per cent of its occurrences lie in one longer phrase.

    A null language is ``und``, null and empty texts have no phrases, repeated rows count each
    time, other columns are ignored, and an empty table gives an empty result."""
    counts = stored(count_phrases(docs, threshold, longest), "phrases")
    phrases = counts.where("words > 1")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = phrases.select("lang", "phrase", "words", "count", cut.alias("cut")) \
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)")) \
        .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    part = lambda side: counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(f"{side}_count"))
    whole = lambda c: F.col(c).cast("decimal(15,0)")
    # Kept exact: the products may pass 64 bits.
    parted = cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]) \
        .withColumns({"square": whole("count") * whole("count") * 1_000_000, "product": whole("left_count") * whole("right_count")}) \
        .withColumn("score", F.expr("square div product"))
    scored = parted.groupBy("lang", "phrase").agg(
        F.first("count").alias("count"), F.min(F.struct("score", "cut", "left_count", "right_count")).alias("cut"))
    longer = phrases.where("words > 2").select("lang", F.explode(_runs(F.col("phrase"), F.col("words"))).alias("phrase"), "count") \
        .groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * count") \
        .select("lang", "phrase", "count", "cut.score", "cut.left_count", "cut.right_count")
    # Shares of a language are cut to the top first, so that no task sorts all its phrases.
    best = (F.desc("score"), F.desc("count"), F.asc("phrase"))
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*best))
    first = own.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64))) \
        .withColumn("rank", rank("lang", "share")).where(F.col("rank") <= top)
    total = counts.where("words = 0").select("lang", F.col("count").alias("total"))
    return first.withColumn("rank", rank("lang")).where(F.col("rank") <= top).join(total, "lang").select(
        "lang", "rank", "phrase", "count", "left_count", "right_count", "total", "score")
