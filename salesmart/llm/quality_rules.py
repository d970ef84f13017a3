"""Quality rules in a cascade that stops at the first one a document breaks.

Everything here is built-in Spark expressions."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

WHITE_SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
WINDOW = 5
_CAPITALS = "".join(map(chr, range(65, 91)))

#: What breaks each rule, in SQL over ``text`` and the columns of :func:`measured`.
RULES = {
    "short": "n_words < 10",
    "repeats": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "2 * n_dup_lines > n_lines",
    "stutter": "5 * regexp_count(text, '(?<![^ ])([^ ]++) \\\\1(?![^ ])') > n_words",
    "odd word length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": f"2 * (length(text) - length(translate(text, '{_CAPITALS}', ''))) > word_chars",
    "unreadable": r"20 * regexp_count(text, '[\\x00-\\x08\\x0E-\\x1F\\x7F\\uFFFD]') > word_chars",
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of five that occur twice or more. Windows are compared by a
    64-bit fingerprint; only texts with a repeated one have theirs sorted."""
    def prints(hashed: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(hashed) - WINDOW)
        return F.transform(at, lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(WINDOW))))

    def places(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("print"), i.alias("at"))))
        again = lambda s, k, other: F.coalesce(F.get(s, k)["print"] == F.get(s, k + other)["print"], F.lit(False))
        return F.array_sort(_with(ordered, lambda s: F.transform(F.filter(
            F.sequence(F.lit(0), F.size(s) - 1), lambda k: again(s, k, 1) | ((k > 0) & again(s, F.greatest(k, F.lit(1)), -1))),
            lambda k: F.get(s, k)["at"])))

    # A window adds the words up to the next one, at most its own.
    covered = lambda at: F.aggregate(F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(b - a, F.lit(WINDOW))),
                                     F.lit(0), lambda total, more: total + more)
    count = lambda windows: F.when(F.size(F.array_distinct(windows)) < F.size(windows), _with(places(windows), covered)).otherwise(0)
    return F.when(F.size(words) < WINDOW, 0).otherwise(
        _with(F.transform(words, lambda w: F.xxhash64(w)), lambda hashed: _with(prints(hashed), count)))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with counts over the whole text, all long: ``n_words``, the
    characters in them (``word_chars``), ``n_symbols``, ``n_lines`` that hold a word, how many of
    them equal an earlier one (``n_dup_lines``), and the words in five-word windows found twice or
    more (``n_repeat_words``). A null text is an empty one."""
    text = F.col("text")
    without = lambda signs: F.length(F.translate(text, signs, ""))
    words = F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    of_words = _with(words, lambda w: F.struct(F.size(w).alias("all"), _repeated_words(w).alias("again")))
    of_lines = _with(lines, lambda line: F.struct(F.size(line).alias("all"), F.size(F.array_distinct(line)).alias("different")))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .select("doc_id", "text", of_words.alias("words"), of_lines.alias("lines"), without(WHITE_SPACE).alias("word_chars"),
                (F.length(text) - without(SYMBOLS)).alias("n_symbols")) \
        .select("doc_id", "text", *(c.cast("long").alias(name) for name, c in {
            "n_words": F.col("words.all"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"), "n_lines": F.col("lines.all"),
            "n_dup_lines": F.col("lines.all") - F.col("lines.different"), "n_repeat_words": F.col("words.again")}.items()))


def order_rules(docs: DataFrame, rules: dict[str, str], sample_rows: int = 1_000) -> list[str]:
    """The names of ``rules``, those first that reject most documents per second.

    Both are measured on a sample of about ``sample_rows`` of ``docs(doc_id, text)``: each rule runs over it
    on its own, and the time of a rule that does nothing is taken off. The order decides only how
    much work is saved, never which documents are kept."""
    rows = docs.count()
    chosen = docs.select("doc_id", "text").sample(min(1.0, sample_rows / max(rows, 1)), seed=5)
    sample = stored(measured(chosen).coalesce(1), "rule-sample")

    def run(condition: str) -> tuple[float, float]:
        took = []
        for _ in range(2):
            start = time.perf_counter()
            rejected = sample.agg(F.avg(F.expr(condition).cast("int"))).first()[0] or 0.0
            took.append(time.perf_counter() - start)
        return min(took), rejected

    idle, _ = run("length(text) < 0")
    gain = {}
    for name, condition in rules.items():
        took, rejected = run(condition)
        gain[name] = rejected / max(took - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def apply_rules(docs: DataFrame, rules: dict[str, str] | None = None, sample_rows: int = 1_000) -> DataFrame:
    """Judge every document of ``docs(doc_id, text)`` by ``rules``, :data:`RULES` unless given.

    Returns the columns of :func:`measured` and ``rejected_by``, the first rule in the order of
    :func:`order_rules` that the document breaks, or null if it breaks none; later rules are not
    worked out for it. A rule that gives null is not broken.

    Null and empty texts have counts of 0, repeated rows are each judged, other columns are
    ignored, and an empty table gives an empty result."""
    rules = RULES if rules is None else rules
    verdict = F.lit(None).cast("string")
    for name in reversed(order_rules(docs, rules, sample_rows)):
        verdict = F.when(F.expr(rules[name]), name).otherwise(verdict)
    return measured(docs).withColumn("rejected_by", verdict)
