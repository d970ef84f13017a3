"""Near-duplicate documents by the Jaccard similarity of their word shingles.

SetSketch registers narrow the search: banded they propose pairs, and their joint likelihood
estimates a pair's similarity. Every link is then confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components, reach
from salesmart.llm.storage import stored
from salesmart.llm.text import by_bytes, mix, window_prints, words_of

#: A register is the smallest exponential value of a set, on a logarithmic scale of this base
#: and cut off at both ends.
BASE, RATE, TOP = 1.001, 20.0, 65535
TILE_SHINGLES, TILE_ROWS = 300_000, 2_000  # most in one tile, give or take its share of a pool
ROW_BITS = 12  # so many bits of a 64-bit key number the text, the others its shingles


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to 4,096 texts in ascending order, one text after another,
    and where each text's begin. A text of fewer words is one shingle."""
    words = words_of(texts, lower=True)
    prints, at = window_prints(words, length, whole_if_shorter=True)
    row = np.searchsorted(words.first, at, "right") - 1
    keys = np.unique((row.astype(np.uint64) << np.uint64(64 - ROW_BITS)) | (prints >> np.uint64(ROW_BITS)))
    first = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(64 - ROW_BITS))
    return keys & np.uint64((1 << (64 - ROW_BITS)) - 1), np.append(first, len(keys))


def registers(shingles: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """``count`` SetSketch registers of each set that is not empty. The registers of a union
    are the larger ones of its parts'."""
    start = first[:-1][np.diff(first) > 0]
    values = mix(shingles)
    factors = np.random.default_rng(5).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.empty((count, len(start)), np.uint64)
    for i, factor in enumerate(factors):
        lowest[i] = np.minimum.reduceat(values * factor, start)
    exponential = -np.log1p(-(lowest.T + 0.5) / 2.0 ** 64)
    return np.clip(np.floor(1 - np.log(exponential / RATE) / np.log(BASE)), 0, TOP).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair of sets, from how many registers are
    larger, smaller and equal, given both sizes."""
    more, less = (a > b).sum(1), (a < b).sum(1)
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    chance = lambda x: np.clip(-np.log(1 - x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(u - v * j), chance(v - u * j)
        return more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(np.clip(1 - up - down, 1e-12, 1))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):  # the likelihood has one peak
        third = (high - low) / 3
        left = likelihood(low + third) > likelihood(high - third)
        low, high = np.where(left, low, low + third), np.where(left, high - third, high)
    return (low + high) / 2


def near_duplicates(docs: DataFrame, percent: int = 85, length: int = 5, bands: int = 24, rows: int = 5) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose sets of ``length``-word shingles have at least
    ``percent`` per cent of their union in common.

    Returns ``doc_id, n_shingles, component_id``, the last being the smallest doc_id
    reachable through such links. Words are what ASCII white space separates, with A-Z
    folded. With 24 bands of 5 registers a pair just at 85 % is missed once in a million.

    1. Equal sets form a class with one representative, however many copies there are.
    2. Representatives that share a band are candidates. Those with too many shingles that
       no other candidate has cannot reach the threshold with anyone and are let go.
    3. In each band the most typical member is compared with all others, which joins most of
       a large group at a cost that grows only with its size.
    4. Where members of a band are still in different groups, the band is cut into tiles, and
       every two tiles are compared completely.

    Null and empty texts link with nothing, nor does a row without doc_id; rows that share a
    doc_id are in one group. Other columns are ignored."""
    count = bands * rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p.slice(i, 4096) for b in batches for p in by_bytes(b) for i in range(0, p.num_rows, 4096)):
            shingles, first = shingle_sets(part["text"], length)
            full = np.diff(first) > 0
            found = registers(shingles, first, count) if full.any() else np.zeros((0, count), np.uint16)
            names = np.zeros((2, part.num_rows), np.uint64)
            if full.any():
                for i, scrambled in enumerate((mix(shingles), mix(~shingles))):
                    names[i, full] = np.add.reduceat(scrambled, first[:-1][full])
            key = np.zeros((part.num_rows, bands), np.uint64)
            for r in range(rows):
                key[full] = mix(key[full] * np.uint64(31) + found[:, r::rows] + np.arange(bands, dtype=np.uint64) * np.uint64(1 << 20))
            sketches = np.full(part.num_rows, None, object)
            sketches[full] = [f.tobytes() for f in found]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array(np.diff(first), pa.int64()), *(pa.array(n.view(np.int64)) for n in names),
                 pa.array(sketches, pa.binary()), pa.array([k if f else [] for k, f in zip(key.view(np.int64), full)], pa.list_(pa.int64()))],
                ["doc_id", "size", "set_a", "set_b", "registers", "bands"])

    sketches = stored(docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, size long, set_a long, set_b long, registers binary, bands array<long>"), "sketches")
    filled = sketches.where("size > 0 and doc_id is not null")
    classes = stored(filled.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("registers").alias("registers"), F.first("bands").alias("bands")), "classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    banded = stored(banded.join(crowded, "band").select("band", "id"), "bands")
    sets = _stored_sets(docs, banded.select(F.col("id").alias("doc_id")).distinct(), length)
    own = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle") \
        .agg(F.min("id").alias("id"), F.count("*").alias("holders")).where("holders = 1").groupBy("id").agg(F.count("*").alias("own"))
    likely = stored(sets.select("id", F.size("shingles").alias("size")).join(own, "id", "left")
                    .select("id", "size", (F.coalesce("own", F.lit(0)) / F.col("size")).alias("odd"), (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
                    .where(F.col("odd") <= (100 - percent) / 100 + 1e-9), "likely")
    banded = stored(banded.join(likely, "id"), "bands")

    # Two sets share at most the smaller number of shingles that either has in common with anyone.
    most = F.least("x.common", "y.common")
    possible = 100 * most >= percent * (F.col("x.size") + F.col("y.size") - most)
    hubs = banded.groupBy("band").agg(F.min(F.struct("odd", "id", "size", "common")).alias("hub"), F.count("*").alias("members")) \
        .where("members > 1").select("band", "hub.*")
    first_pairs = banded.alias("x").join(hubs.alias("y"), (F.col("x.band") == F.col("y.band")) & possible) \
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    links = _confirmed(first_pairs, classes, sets, percent)

    # All who share a band also share its hub, so a hub's followers are compared once for all bands.
    group = connected_components(links)
    pools = banded.join(hubs.select("band", F.col("id").alias("hub")), "band").select("hub", "id", "size").distinct() \
        .join(group, "id", "left").withColumn("group", F.coalesce("component", "id"))
    mixed = pools.groupBy("hub").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.sum("size").alias("shingles"), F.count("*").alias("members")) \
        .where("low < high").select("hub", F.ceil(F.greatest(F.col("shingles") / TILE_SHINGLES, F.col("members") / TILE_ROWS)).alias("tiles"))
    more = _compare_pools(pools.join(mixed, "hub"), sets, percent)

    group = connected_components(links.unionByName(more))
    names = classes.join(group, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    linked = filled.join(names, ["set_a", "set_b"]).select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    alone = sketches.where("size = 0 or doc_id is null").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def _compare_pools(pools: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join up all members of each pool ``(hub, id, tiles)`` that are similar.

    A member meets each tile of its pool in one task, and a task sees two tiles. There, one
    matrix product counts the common shingles of all pairs."""
    tile = F.pmod(F.xxhash64("id"), F.col("tiles"))
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")
    dealt = pools.select("hub", "id", tile.alias("tile"), meets) \
        .select("hub", "id", "tile", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids, shingles = table["id"].to_numpy(), table["shingles"].combine_chunks()
        size = np.diff(shingles.offsets.to_numpy())
        row = np.repeat(np.arange(len(ids)), size)
        names, column, holders = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        first = table["tile"].to_numpy() == key[1].as_py()
        a, b = (np.flatnonzero(first), np.flatnonzero(first if key[1] == key[2] else ~first))
        column = (np.cumsum(holders > 1) - 1)[column][use := (holders > 1)[column]]  # the others are in no pair
        row, common = row[use], np.zeros((len(a), len(b)))
        order = np.argsort(column, kind="stable")
        for at in range(0, int((holders > 1).sum()), 4096):
            part = order[slice(*np.searchsorted(column[order], (at, at + 4096)))]
            has = np.zeros((len(ids), 4096), np.float32)
            has[row[part], column[part] - at] = 1
            common += has[a] @ has[b].T
        found = 100 * common >= percent * (size[a][:, None] + size[b] - common)
        own, root = (np.concatenate(x) for x in ((ids[a], ids[b]), reach(found, ids[a], ids[b])))
        return pa.table({"a": own[own != root], "b": root[own != root]})

    return stored(dealt.join(sets, "id").groupBy("hub", "one", "two").applyInArrow(compare, "a long, b long"), "links")


def _stored_sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``id, shingles`` of the documents that ``wanted(doc_id)`` lists."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p.slice(i, 4096) for b in batches for p in by_bytes(b) for i in range(0, p.num_rows, 4096)):
            shingles, first = shingle_sets(part["text"], length)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))],
                ["id", "shingles"])

    return stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(gather, "id long, shingles array<long>"), "sets")


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that reach ``percent`` on their full sets. Pairs that the registers
    put more than five standard errors below it are not looked up."""
    side = lambda s: classes.select(F.col("id").alias(s), F.col("size").alias(f"size_{s}"), F.col("registers").alias(f"registers_{s}"))
    pairs = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("registers_a", "registers_b"))
                guess = estimate_similarity(a, b, batch["size_a"].to_numpy(), batch["size_b"].to_numpy())
                margin = 5 * np.sqrt(percent * (100 - percent) / a.shape[1]) / 100
                yield batch.select(["a", "b"]).filter(pa.array(guess >= percent / 100 - margin))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                common = len(a) - len(np.setdiff1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(estimate, "a long, b long")
    full = lambda s: sets.select(F.col("id").alias(s), F.col("shingles").alias(f"set_{s}"))
    return stored(stored(likely, "pairs").join(full("a"), "a").join(full("b"), "b").mapInArrow(confirm, "a long, b long"), "links")
