"""Phrase mining against counting everything in plain Python."""

import re
import time
from collections import Counter, defaultdict

import numpy as np
from corpus import table, texts

from salesmart.llm.collocations import Sieve, Summary, count_phrases, mine_collocations

SCHEMA = "doc_id long, text string, lang string"


def _expected(rows, threshold, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        kept = []
        for p, a in frequent.items():
            inside = lambda q: len(q) > len(p) and any(q[i: i + len(p)] == p for i in range(len(q)))
            if not any(inside(q) and 100 * b >= 50 * a for q, b in frequent.items()):
                score, _, l, r = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def test_phrases(spark):
    rows = [(i, t, ("en", None, "é")[(i or 0) % 3]) for i, t in texts(9, count=150, words=60)]
    rows += [(2000 + i, "Big  red\tdog. red dog, big; red", "en") for i in range(12)] + [(3000, "a\x0bb\x0cc", "")]
    for longest, threshold, top in ((3, 3, 40), (4, 10, 5000)):
        got = mine_collocations(table(spark, rows, SCHEMA), threshold, longest, top).collect()
        expected = _expected(rows, threshold, longest, top)
        assert len(expected) > 40 and sorted(map(tuple, got)) == expected
    assert mine_collocations(table(spark, [], SCHEMA)).count() == 0
    assert mine_collocations(table(spark, [(1, None, None), (2, " ", "en")], SCHEMA)).count() == 0


def test_small_summaries_lose_nothing(spark):
    rows = [(i, t, None) for i, t in texts(10, count=200, words=60)]
    found = lambda **sizes: sorted(map(tuple, count_phrases(table(spark, rows, SCHEMA), 8, 3, **sizes).collect()))
    assert found(capacity=50, sieve_bytes=64) == found()


def test_summary_keeps_what_is_frequent():
    rng = np.random.default_rng(4)
    drawn = np.concatenate([rng.zipf(1.3, 60_000).astype(np.uint64), np.arange(10 ** 6, 10 ** 6 + 20_000, dtype=np.uint64)])
    rng.shuffle(drawn)
    summary = Summary(threshold=20, capacity=len(drawn) // 20 + 1)
    for part in np.array_split(drawn, 30):
        summary.add(*np.unique(part, return_counts=True))
    prints, counts = np.unique(drawn, return_counts=True)
    assert set(prints[counts >= 20]) <= set(summary.frequent()) and 0 < summary.fallen < 20
    assert len(summary.prints) <= summary.capacity == len(drawn) // 20 + 1


def test_small_additions_do_not_sort_the_whole_summary():
    summary, each = Summary(threshold=10, capacity=1 << 18), np.ones(50, np.uint32)
    summary.add(np.arange(1 << 18, dtype=np.uint64), np.full(1 << 18, 9, np.uint32))
    began = time.process_time()
    for i in range(4000):
        summary.add(np.arange(50 * i, 50 * i + 50, dtype=np.uint64), each)
    assert len(summary.frequent()) == 200_000 and time.process_time() - began < 5


def test_sieve_misses_none():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2)
    sieve = Sieve.empty(7, 20_000)
    for part in range(7):
        own = prints[sieve.part_of(prints) == part]
        sieve.bits[part * sieve.stretch // 8: (part + 1) * sieve.stretch // 8] = np.frombuffer(sieve.stretch_of(own), np.uint8)
    others = rng.integers(0, 1 << 63, 20_000, dtype=np.uint64)
    assert sieve.holds(prints).all() and sieve.holds(others).mean() < 0.1
