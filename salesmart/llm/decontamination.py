"""Find passages of benchmark items in documents with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from salesmart.llm.text import NOT_ALPHANUMERIC, by_bytes, words_of

MATCHES = {"n_words": LongType(), "n_hit": LongType(), "items": ArrayType(StringType()),
           "longest": LongType(), "longest_at": LongType(), "longest_item": StringType()}


def _ranks(ids: np.ndarray, depth: int) -> list[np.ndarray]:
    """Level k orders every suffix by its first 2**k words; the last level, of at least
    ``depth`` words, is the suffix array's order. 0 stands for an end and never matches on."""
    levels, step = [ids], 1
    while step < depth:
        low = levels[-1].astype(np.int64)
        ahead = np.zeros_like(low)
        ahead[:-step] = low[step:]
        _, rank = np.unique(np.where(low > 0, (low << 32) | ahead, 0), return_inverse=True)
        levels.append(rank + (0 if (low == 0).any() else 1))
        step *= 2
    return levels


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common."""
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        inside = (np.maximum(a, b) + (1 << k) <= len(levels[0]))
        safe_a, safe_b = np.where(inside, a, 0), np.where(inside, b, 0)
        same = inside & (levels[k][safe_a] == levels[k][safe_b]) & (ends[safe_a] - safe_a >= 1 << k) & (ends[safe_b] - safe_b >= 1 << k)
        for x in (a, b, length):
            x += same << k
    return length


def _ends(ids: np.ndarray) -> np.ndarray:
    """For each position, where its run of words ends."""
    stops = np.flatnonzero(ids == 0)
    return np.append(stops, len(ids))[np.searchsorted(stops, np.arange(len(ids)))]


class _Benchmark:
    """The items' words as numbers from 1, with a 0 after each item."""

    def __init__(self, items: list[tuple], length: int):
        words = words_of(pa.array([t for _, t in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.names = np.array(["" if i is None else str(i) for i, _ in items], object)
        self.vocabulary = np.unique(words.prints)
        counts = words.counts
        self.ids = np.zeros(len(words.prints) + len(items), np.int64)
        owner = np.repeat(np.arange(len(items)), counts)
        at = np.arange(len(words.prints)) + owner
        self.ids[at] = np.searchsorted(self.vocabulary, words.prints) + 1
        self.at, self.owner = at, owner
        left = np.repeat(words.first[1:], counts) - np.arange(len(words.prints))
        window = np.minimum(length, counts)[owner]
        self.starts_window = left >= window
        self.window = window
        self.depth = int(counts.max(initial=1))
        self.shortest = int(window.min(initial=length))

    def search(self, table: pa.RecordBatch) -> dict[str, list]:
        words = words_of(table["text"], NOT_ALPHANUMERIC, lower=True)
        n, rows = len(words.prints), table.num_rows
        place = np.minimum(np.searchsorted(self.vocabulary, words.prints), max(len(self.vocabulary) - 1, 0))
        known = self.vocabulary[place] == words.prints if len(self.vocabulary) else np.zeros(n, bool)
        # Only runs of words that the benchmark uses, long enough for a window, can match.
        doc = np.repeat(np.arange(rows), words.counts)
        change = np.ones(n, bool)
        change[1:] = (known[1:] != known[:-1]) | (doc[1:] != doc[:-1])
        run_start = np.flatnonzero(change)
        size = np.diff(np.append(run_start, n))
        use = known[run_start] & (size >= self.shortest) if n else np.zeros(0, bool)
        keep = np.repeat(use, size)
        at = np.flatnonzero(keep)
        hit = np.zeros(n + 1, np.int64)
        items: list[set] = [set() for _ in range(rows)]
        longest, longest_at, longest_item = np.zeros(rows, np.int64), np.full(rows, -1), np.full(rows, None, object)
        matches = [(np.zeros(0, np.int64),) * 4]
        if len(at):
            run_no = np.repeat(np.cumsum(use) - 1, size)[at]
            spot = np.arange(len(at)) + run_no  # a 0 after each run
            shard = np.zeros(len(at) + run_no[-1] + 1, np.int64)
            shard[spot] = place[at] + 1
            ids = np.concatenate([shard, self.ids])
            levels, ends = _ranks(ids, self.depth), _ends(ids)
            suffixes = spot[np.argsort(levels[-1][spot], kind="stable")]
            for length in np.unique(self.window):
                # Two overlapping stretches name a suffix's first words and sort as the array does.
                k = int(length).bit_length() - 1
                name = lambda p: (levels[k][p].astype(np.int64) << 32) | levels[k][p + length - (1 << k)]
                shelf = suffixes[ends[suffixes] - suffixes >= length]
                want = np.flatnonzero((self.window == length) & self.starts_window)
                test = self.at[want] + len(shard)
                low, high = (np.searchsorted(name(shelf), name(test), side) for side in ("left", "right"))
                found = high - low
                which = np.repeat(np.arange(len(want)), found)
                there = shelf[np.repeat(low, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)]
                word = at[np.searchsorted(spot, there)]
                np.add.at(hit, word, 1)
                np.add.at(hit, word + length, -1)
                matches.append((doc[word], word, self.owner[want[which]], _common(levels, there, test[which], ends)))
        where, word, item, common = (np.concatenate([m[i] for m in matches]) for i in range(4))
        for pair in np.unique((where << 32) | item):
            items[pair >> 32].add(self.names[pair & 0xFFFFFFFF])
        best = np.lexsort((item, word, -common, where))
        best = best[np.unique(where[best], return_index=True)[1]]
        d = where[best]
        longest[d], longest_at[d], longest_item[d] = common[best], word[best] - words.first[d], self.names[item[best]]
        covered = np.concatenate([[0], np.cumsum(np.cumsum(hit[:n]) > 0)])
        return {"n_words": words.counts, "n_hit": covered[words.first[1:]] - covered[words.first[:-1]],
                "items": [sorted(x) for x in items],
                "longest": longest, "longest_at": longest_at, "longest_item": list(longest_item)}


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, length: int = 10,
                      keep: tuple[str, ...] = ("doc_id",), max_benchmark_bytes: int = 64 << 20) -> DataFrame:
    """Report every verbatim passage of ``benchmark(item_id, text)`` in ``docs(text, ...)``.

    Words are runs of ASCII letters and digits, folded to lower case, and of non-ASCII
    characters. A passage is ``length`` consecutive words of an item, or the whole of a
    shorter item. Returns, after each document's columns ``keep``, ``n_words``, ``n_hit`` (its
    words inside any passage), ``items`` (ids found, as sorted strings) and the longest match:
    how many words, from which word of the document on, and of which item.

    Each run of documents with some 4 MB of text is one shard. Its suffix array holds the suffixes that begin
    with words of the benchmark, and every benchmark suffix is searched in it; no
    document leaves its partition. Every task gets the benchmark, so one of more than
    ``max_benchmark_bytes`` is refused: search it in parts. Null and empty texts have no
    words and match nothing, items of one id count as one, a null item_id is named by the
    empty string, and repeated rows are each reported."""
    size, = benchmark.agg(F.coalesce(F.sum(F.octet_length("text") + F.lit(16)), F.lit(0))).first()
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes; search it in parts of {max_benchmark_bytes} at most")
    items = [tuple(r) for r in benchmark.select("item_id", "text").where("text is not null").collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Benchmark(items, length)
        for batch in (part for whole in batches for part in by_bytes(whole)):
            found = index.search(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch[f"keep_{i}"] for i in range(len(keep))),
                 *(pa.array(found[c], to_arrow_type(kind)) for c, kind in MATCHES.items())], [*keep, *MATCHES])

    kept = docs.select(*keep)
    schema = StructType([*kept.schema.fields, *(StructField(name, kind) for name, kind in MATCHES.items())])
    return docs.select("text", *(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep))).mapInArrow(search, schema)
