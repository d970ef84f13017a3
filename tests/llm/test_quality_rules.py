"""Quality rules against counting in plain Python."""

import re

from corpus import table, texts
from pyspark.sql import functions as F

from salesmart.llm.quality_rules import apply_rules, measured, order_rules

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(again))


def test_counts(spark):
    rows = texts(11) + [(700, "a b c d e a b c d e"), (701, "a b c d e x a b c d e f a b c d e f"), (702, "x\n\n x\nx\r\nx\n \nx"), (703, "#|<é>| \x0b\x0c%"),
                        (704, "🙂 " * 6), (705, "a a a a a"), (706, "a a a a a a")]
    got = {(r.doc_id, r.text): tuple(r[m] for m in MEASURES) for r in measured(table(spark, rows)).collect()}
    assert got == {(i, t or ""): _counts(t) for i, t in rows}
    assert measured(table(spark, [])).count() == 0


def test_long_repeating_texts_take_linear_time(spark):
    rows = [(1, "ab cd " * 150_000), (2, " ".join(map(str, range(200_000))) + " 1 2 3 4 5"), (3, "line\n" * 200_000)]
    got = {r.doc_id: (r.n_words, r.n_repeat_words, r.n_dup_lines) for r in measured(table(spark, rows)).collect()}
    assert got == {1: (300_000, 300_000, 0), 2: (200_005, 10, 0), 3: (200_000, 200_000, 199_999)}


def test_cascade(spark):
    text = "An ordinary text with some words, number {}, that nobody would want to throw away."
    rows = [(i, text.format(i)) for i in range(40)] + [(100 + i, text.format(i).replace(" ", " # ")) for i in range(10)]
    rows += [(200, None), (201, text.upper()), (202, "over and over " * 20), rows[0]]
    docs = table(spark, rows)
    judged = [(r.doc_id, r.rejected_by) for r in apply_rules(docs).collect()]
    assert len(judged) == len(rows) and {i for i, rule in judged if rule is None} == set(range(40))
    assert dict(judged)[200] == "short" and dict(judged)[201] == "capitals"
    # Of two rules that cost the same, the one that rejects more comes first; a null verdict keeps.
    rules = {"few": "n_symbols > 50", "none": "null", "many": "n_symbols >= 0"}
    assert order_rules(docs, rules)[0] == "many"
    assert apply_rules(docs, {"none": "cast(null as boolean)"}).where("rejected_by is not null").count() == 0
    assert apply_rules(table(spark, [])).count() == 0


def test_the_order_does_not_change_the_verdict(spark):
    docs = table(spark, texts(12))
    kept = lambda rules: sorted(str(r.doc_id) for r in apply_rules(docs, rules).where(F.col("rejected_by").isNull()).collect())
    rules = {"symbols": "n_symbols > 0", "short": "n_words < 20", "repeats": "n_repeat_words > 0"}
    assert kept(rules) == kept(dict(reversed(rules.items())))
