"""Search, scoring and redaction against plain Python on small texts."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from corpus import table, texts
from pyspark.sql import functions as F

from salesmart.llm.decontamination import benchmark_matches
from salesmart.llm.pii import find_personal_data, written
from salesmart.llm.quality import fit_preferences, score_quality, text_features, train_quality
from salesmart.llm.suffix_tree_lm import _pack, _Runs, _unpack, score_texts


def test_benchmark_passages(spark):
    rows = texts(4)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    items = [(1, " ".join(rows[0][1].split()[:30])), (2, rows[4][1].upper()), (3, None), (4, "!!"), (5, "one"), (5, "changed"), (6, "never seen words")]
    windows = [(str(i), tuple(w[k: k + 10])) for i, t in items for w in [word.findall(fold(t))] for k in range(max(1, len(w) - 9)) if w]
    expected = []
    for doc_id, text in rows:
        words, hit, found = word.findall(fold(text)), set(), set()
        for name, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k: k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(name)
        expected.append((doc_id, len(words), len(hit), sorted(found)))
    got = benchmark_matches(table(spark, rows), table(spark, items, "item_id long, text string"))
    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()))) == sorted(map(str, expected))
    longest = {r.doc_id: r for r in got.collect()}[1]
    assert longest.longest >= 10 and longest.longest_item in ("1", "2")
    empty = table(spark, [], "item_id long, text string")
    assert benchmark_matches(table(spark, rows), empty).where("n_hit > 0").count() == 0


def test_personal_data(spark):
    # Made-up addresses and numbers; the card numbers pass the check digit or just miss it.
    rows = [(1, "é mail a.b@x.example.com, c_d@e.f.g_h@i.jk or @no"), (2, "10.0.0.255 and 10.0.0.256 v1.2.3.4.5.6.7.8"),
            (3, "4539 1488 0343 6467, 4539-1488-0343-6468 and 4111111111111111"), (4, "call +44 (0)20 7946 0958 or +1-2"),
            (5, None), (6, ""), (7, "x" * 50_000), (8, "1" * 5000 + " 1 2 3")]
    rows += [(20 + i, f"Zebulon{' wrote' * i} from zeb@home.example about {'things ' * i}") for i in range(4)]
    rows += [(40 + i, f"wrote from about things number {i}") for i in range(300)]
    found = {r.doc_id: r.spans for r in find_personal_data(table(spark, rows)).select("doc_id", written(F.col("spans")).alias("spans")).collect()}
    assert found[1] == "email:7:24,email:26:35,email:35:42"
    assert found[2] == "ip:0:10,ip:27:34,ip:35:42"
    assert found[3] == "card:0:19,card:45:61" and found[4] == "phone:5:24"
    assert all(found[i] == "" for i in (5, 6, 7, 8, 40, 339))
    assert found[21] == "email:19:35,term:0:7"
    assert find_personal_data(table(spark, [])).count() == 0


def test_personal_data_is_taken_out_of_the_texts(spark):
    # Made-up addresses and numbers; an address that ends in another one is replaced once.
    rows = [(1, "é a.b@x.example.com, c@10.0.0.1 or @no"), (2, "4539 1488 0343 6467"), (3, None), (4, "nothing")]
    rows += [(20 + i, f"Zebulon{' wrote' * i} from zeb@home.example about") for i in range(4)]
    rows += [(40 + i, f"wrote from about things number {i}") for i in range(300)]
    clean = {r.doc_id: r.text for r in find_personal_data(table(spark, rows)).collect()}
    assert [clean[i] for i in (1, 2, 3, 4)] == ["é [email], [email] or @no", "[card]", "", "nothing"]
    assert clean[21] == " wrote from [email] about" and clean[45] == rows[13][1]


def test_copies_do_not_hide_telling_words(spark):
    # A made-up name and address, in four texts of ten copies each.
    rows = [(i, f"Zebulon{' wrote' * (i % 4)} from zeb@home.example") for i in range(40)]
    rows += [(100 + i, f"wrote from about things number {i}") for i in range(300)]
    found = find_personal_data(table(spark, rows)).where("doc_id < 40").select(written(F.col("spans")).alias("spans")).collect()
    assert len(found) == 40 and all(r.spans.endswith(",term:0:7") for r in found)


def test_language_model_learns_what_follows(spark):
    rng = random.Random(5)
    chain = {"a": "bc", "b": "cd", "c": "da", "d": "ab"}
    def walk(n):
        out = [rng.choice("abcd")]
        while len(out) < n:
            out.append(rng.choice(chain[out[-1]]))
        return " ".join(out)
    rows = [(i, walk(rng.randint(5, 60)), i % 5 != 0) for i in range(400)] + [(900, None, True), (901, "", None), (902, "A zzz", False)]
    got = {r.doc_id: r for r in score_texts(table(spark, rows, "doc_id long, text string, learn boolean")).collect()}
    held_out = [r for r in got.values() if not r.learn and r.doc_id < 900]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    tokens = [w for _, t, learn in rows if learn for w in (t or "").split() + ["END"]]
    unit = len(tokens) + len(set(tokens)) + 1
    expected = sum(np.log10((tokens.count(w) + 1) / unit) for w in ("a", "zzz", "END"))
    assert got[902].train_tokens == len(tokens) and (got[902].n_tokens, got[902].n_known) == (3, 2)
    assert abs(got[902].base_score - expected) < 1e-9 and got[900].n_tokens == got[901].n_tokens == 1
    assert score_texts(table(spark, [], "doc_id long, text string, learn boolean")).count() == 0


def test_runs_of_words_take_little_memory():
    rng = random.Random(8)
    block = pa.chunked_array([[" ".join(rng.choices(["one", "two", "three", "four"], k=3000)) for _ in range(100)]])
    _Runs(block, 3, 36)  # tables that later blocks share
    tracemalloc.start()
    runs = _Runs(block, 3, 36)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(k) for k in runs.keys] == [5, 24, 96]
    assert most < 100 * len(runs.place)


def test_packed_counts_are_small():
    counts = np.random.default_rng(3).choice([0, 1, 1, 1, 1, 1, 2], 20_000)
    for kind in ("<u4", "<i8", "|u1"):
        for values in (counts, counts[:0]):
            assert np.array_equal(_unpack(_pack(values, kind), kind), values)
        assert len(_pack(counts, kind)) < 0.3 * len(counts)


def test_quality_from_preferences(spark):
    rng = random.Random(6)
    clean = lambda: " ".join(rng.choice(("the", "of", "house", "green")) for _ in range(rng.randint(5, 80)))
    rows = [(i, clean() if i % 3 else clean().replace(" ", " %%% ")) for i in range(300)] + [(998, None), (999, "")]
    labels = table(spark, [(i, int(i % 3 > 0)) for i in range(150)] + [(7, None), (None, 1)], "doc_id long, quality int")
    docs = table(spark, rows)
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(150, 300)) and 0 <= scores[998] == scores[999] <= 1
    nothing = train_quality(docs, labels.limit(0))
    assert {r.quality_score for r in score_quality(docs, nothing).collect()} <= {0.0, 1.0}
    features = text_features(docs.toArrow()["text"])
    assert (fit_preferences(features, np.ones(len(features), bool)).score(features) > 0.99).all()


def test_identifiers_in_the_company_of_personal_data_go_too(spark):
    # Made-up keys and numbers: sixteen digits that fail the check digit stand with addresses, order numbers do not.
    rows = [(i, f"note {i} {4000000000000000 + i * 977} ende" + (f" from u{i}@home.example" if i % 2 else "")) for i in range(40)]
    rows += [(100 + i, f"order 1234567{i:03} of things number {i}") for i in range(300)]
    found = {r.doc_id: r for r in find_personal_data(table(spark, rows)).select("doc_id", "text", written(F.col("spans")).alias("spans")).collect()}
    assert all("term:" in found[i].spans or "card:" in found[i].spans for i in range(40))
    assert found[2].text == "note 2  ende" and found[3].text == "note 3  ende from [email]"
    assert all(found[100 + i].spans == "" and found[100 + i].text == rows[40 + i][1] for i in range(300))


def test_many_addresses_take_linear_time(spark):
    rows = [(1, " ".join(f"u{i}@home.example" for i in range(40_000))), (2, "10.0.0.1 " * 1000)]
    found = {r.doc_id: r for r in find_personal_data(table(spark, rows)).collect()}
    assert len(found[1].spans) == 40_000 and found[1].text == " ".join(["[email]"] * 40_000)
    assert found[2].text == "[ip] " * 1000 and found[1].spans[-1].end == len(rows[0][1])
