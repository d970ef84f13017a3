"""The three deduplications against comparing everything with everything."""

import re

import numpy as np
from corpus import table, texts

from salesmart.llm.embedding_dedup import similar_vectors
from salesmart.llm.near_dedup import estimate_similarity, near_duplicates, registers
from salesmart.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _components(ids, linked):
    root = {i: i for i in ids}
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in ids}


def test_repeated_passages(spark):
    rows = texts()
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 7):
            window = tuple(words[i: i + 8])
            if window in seen:
                gone |= set(range(i, i + 8))
            seen.add(window)
        expected.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    for block_bytes in (500, 1 << 20):
        got = remove_repeated_passages(table(spark, rows), length=8, block_bytes=block_bytes).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert remove_repeated_passages(table(spark, [])).count() == 0


def test_near_duplicate_documents(spark):
    rows = [r for r in texts(2) if r[0] is not None]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = _components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    got = near_duplicates(table(spark, rows)).collect()
    assert len(got) == len(rows) and len(set(group.values())) < len(sets) - 4
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert [tuple(r) for r in near_duplicates(table(spark, [(None, "a b"), (1, None)])).orderBy("doc_id").collect()] == [(None, 1, None), (1, 0, 1)]
    assert near_duplicates(table(spark, [])).count() == 0


def test_sketches_merge_and_estimate():
    values = np.arange(1, 3001, dtype=np.uint64)
    of = lambda x: registers(x, np.array([0, len(x)]), 512)[0]
    a, b = of(values[:2000]), of(values[1000:])
    assert (np.maximum(a, b) == of(values)).all()
    guess = estimate_similarity(a[None], b[None], np.array([2000]), np.array([2000]))[0]
    assert abs(guess - 1 / 3) < 0.1


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(size=12) * (0.05 + 0.3 * (i % 3))], i % 2) for i in range(300)]
    rows += [(900 + i, rows[0][1], 0) for i in range(5)]
    bad = [(950, None, 1), (951, [0.0] * 12, 1), (952, [float("nan")] * 12, 1), (953, [1.0, None], 1), (954, rows[1][1], None), (955, [1.0], 1)]
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    place = {r[0]: i for i, r in enumerate(rows)}
    group = _components(list(place), lambda a, b: links[place[a], place[b]])
    vectors = table(spark, rows + bad, "vec_id long, embedding array<float>, label int")
    for tile_rows in (16, 1024):
        got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(vectors, 0.93, tile_rows).collect()}
        assert got == {i: (int(links[p].sum()), group[i]) for i, p in place.items()} | {r[0]: (0, r[0]) for r in bad}
    assert similar_vectors(vectors.limit(0), 0.93).count() == 0


def test_many_short_texts_of_one_template(spark, monkeypatch):
    # Made-up notices that share most of their words; with small tiles their pool is cut into many.
    from salesmart.llm import near_dedup
    words = "this notice tells all readers that the page they look for has been moved to another place in".split()
    rows = [(i, " ".join([*words, *(f"w{i}x{k}" for k in range(i % 3 + 1))])) for i in range(600)]
    expected = {r.doc_id: r.component_id for r in near_duplicates(table(spark, rows), percent=80).collect()}
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 40)
    assert {r.doc_id: r.component_id for r in near_duplicates(table(spark, rows), percent=80).collect()} == expected
    assert len(set(expected.values())) < 600
