"""Personal data in texts: patterns, and terms that give a person away by their company.

Everything here is built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

# A start that a longer match would have passed over is ruled out by looking back; possessive
# repeats keep long runs of signs linear. The shortest digit groups never match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A run of eight or more letters and digits with a digit among them.
IDENTIFIER = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{8,}+"
IP_VALID = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<kind:string,start:int,end:int,match:string>"


def _passes_luhn(match: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of ten."""
    digits = F.reverse(F.regexp_replace(match, "[^0-9]", ""))
    number = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, number(i)).otherwise(number(i) * 2 - F.when(number(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def _walk(items: Column, one: Callable[..., tuple[Column, Column]], kind: str, text: Column | None = None, run: int = 128) -> Column:
    """Go through ``items`` with a running place: ``one(at, item)`` gives the next place and a value
    of type ``kind``. Returns the last place ``at`` and all values ``done``.

    With ``text``, items have an ``end`` in it, and ``one`` also gets ``cut(start, size)``, which
    takes a part out of it. Both arrays and texts are handled run by run: adding to a long array
    copies it, and a place in a long text is found by counting from its start."""
    begin = lambda at: F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("done"))

    def add_run(state: Column, part: Column) -> Column:
        def through(piece: Column | None) -> Column:
            more = () if piece is None else (lambda start, size: F.substring(piece, start - state["at"] + 1, size),)

            def add(inner: Column, item: Column) -> Column:
                at, value = one(inner["at"], item, *more)
                return F.struct(at.cast("int").alias("at"), F.concat(inner["done"], F.array(value.cast(kind))).alias("done"))

            return _with(F.aggregate(part, begin(state["at"]), add), lambda new: F.struct(
                new["at"].alias("at"), F.concat(state["done"], new["done"]).alias("done")))

        if text is None:
            return through(None)
        reach = F.greatest(F.array_max(F.transform(part, lambda item: item["end"])), state["at"]) - state["at"]
        return _with(F.substring(text, state["at"] + 1, reach), through)

    runs = lambda all_items: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_items) / run).cast("int")),
                                         lambda i: F.slice(all_items, i * run + 1, run))
    return F.aggregate(_with(items, runs), begin(F.lit(0)), add_run)


def spans(text: Column, pattern: Column, kind: str) -> Column:
    """All leftmost matches of ``pattern`` that do not overlap, as ``kind, start, end, match`` in
    code points. What stands between the matches gives their places."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, F.lit(-1)), F.lit(1), F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def place(at: Column, step: Column) -> tuple[Column, Column]:
        begin = at + step["gap"]
        end = begin + F.length(step["match"])
        return end, F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), step["match"].alias("match"))

    return _walk(steps, place, SPAN)["done"]


def base_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers, in this order and then by place."""
    digits = lambda match: F.length(F.regexp_replace(match, "[^0-9]", ""))
    none = F.from_json(F.lit("[]"), f"array<{SPAN}>")
    found = lambda hint, pattern, kind: F.when(hint, spans(text, F.lit(pattern), kind)).otherwise(none)
    return F.concat(
        found(F.contains(text, F.lit("@")), EMAIL, "email"),
        F.filter(found(text.rlike(r"[0-9]\.[0-9]"), IP, "ip"), lambda s: s["match"].rlike(IP_VALID)),
        F.filter(found(text.rlike(CARD), CARD, "card"), lambda s: _passes_luhn(s["match"])),
        F.filter(found(F.contains(text, F.lit("+")), PHONE, "phone"), lambda s: digits(s["match"]).between(9, 15)))


def shape_of(match: Column) -> Column:
    """An identifier generalised to its length, at most 64, and whether it is all digits."""
    return F.concat(F.when(match.rlike("^[0-9]+$"), "digits").otherwise("mixed"), F.least(F.length(match), F.lit(64)).cast("string"))


def _telling_shapes(every: DataFrame, texts: int, holders: int, min_share: float, min_bits: float, min_texts: int) -> list[str]:
    """Shapes of identifiers (120 at most) that stand mainly in texts with personal data."""
    shapes = every.where("size(ids) > 0").select(
        "text_id", (F.size("spans") > 0).alias("holds"), F.explode(F.array_distinct(F.transform("ids", lambda s: shape_of(s["match"])))).alias("shape"))
    found = shapes.distinct().groupBy("shape").agg(F.count("*").alias("texts"), F.avg(F.col("holds").cast("int")).alias("share"))
    return [r["shape"] for r in found.where((F.col("texts") >= min_texts) & (F.col("share") >= min_share)
                                            & (F.log2(F.col("share") * texts / max(holders, 1)) >= min_bits)).collect()]


def find_personal_data(docs: DataFrame, min_share: float = 0.5, min_bits: float = 6.0, min_texts: int = 3,
                       shape_share: float = 0.25, shape_bits: float = 2.0, shape_texts: int = 8) -> DataFrame:
    """Find personal data in ``docs(doc_id, text)`` and the terms that reveal it.

    Returns ``doc_id, spans, text``, the text being :func:`redacted`. Spans are first those of
    the patterns, then of kind ``term`` what stays telling after the data itself is removed. How
    strongly a term reveals personal data is estimated from the corpus:

    * A word, for one piece of personal data (an entity): of the texts with the word, at least
      ``min_share`` hold the entity, which is ``min_bits`` bits more than by chance, and the two
      meet in ``min_texts`` different texts. Such words are marked where the entity stands.
    * An identifier, a run of eight or more letters and digits, for personal data of any kind. As
      each stands once or twice only, it is generalised to its :func:`shape_of`. Identifiers are
      marked everywhere if at least ``shape_share`` of the texts with their shape hold personal
      data, ``shape_bits`` more than by chance, in ``shape_texts`` texts or more.

    Copies of one text count once as evidence. Null texts are empty, repeated rows are each
    reported, other columns are ignored, and an empty table gives an empty result. Texts
    without personal data and identifiers are never changed."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base, none = base_spans(F.col("text")), F.array().cast(f"array<{SPAN}>")
    identifiers = F.when(F.col("text").rlike("[0-9]"), spans(F.col("text"), F.lit(IDENTIFIER), "term")).otherwise(none)
    every = docs.select("doc_id", text.alias("text")).select(
        "doc_id", base.alias("spans"), identifiers.alias("ids"), F.xxhash64("text").alias("text_id"), "text")
    # Texts without personal data have a column of their own, which only the result reads.
    holds = F.size("spans") > 0
    every = stored(every.select("doc_id", "spans", _apart("ids", "spans").alias("ids"), "text_id", F.when(holds, F.col("text")).alias("text"),
                                F.when(~holds, F.col("text")).alias("plain")), "spans")
    holders = every.where("text is not null")
    rows, holding_rows = every.select("text_id", holds.alias("holds")).distinct().agg(F.count("*"), F.count_if("holds")).first()
    shapes = _telling_shapes(every, rows, holding_rows, shape_share, shape_bits, shape_texts)

    entity = F.explode(F.array_distinct(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], F.lower(s["match"])))))
    entities = holders.select("text_id", entity.alias("entity")).distinct()
    known = entities.groupBy("entity").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_texts)
    meetings = stored(entities.join(known, "entity"), "entities")
    words = lambda c: F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit(r"(?<![\p{L}\p{N}@.])\p{L}{3,}(?![\p{L}\p{N}@])"), F.lit(0)))
    texts = holders.join(meetings.select("text_id").distinct(), "text_id", "left_semi") \
        .groupBy("text_id").agg(F.first("text").alias("text")).select("text_id", F.explode(words(F.col("text"))).alias("term"))
    pairs = stored(meetings.join(texts, "text_id").groupBy("entity", "term")
                   .agg(F.count("*").alias("both"), F.first("texts").alias("texts")).where(F.col("both") >= min_texts), "pairs")
    leaks = pairs.limit(0).select("entity", "term")
    if not pairs.isEmpty():
        # How many different texts of the whole corpus have each of these words.
        different = docs.groupBy(F.xxhash64(text).alias("text_id")).agg(F.first(F.array_join(words(text), " ")).alias("words"))
        holding = different.select(F.explode(F.split("words", " ")).alias("term")).groupBy("term").agg(F.count("*").alias("holding"))
        share = F.col("both") / F.col("holding")
        leaks = pairs.join(holding, "term").where(
            (share >= min_share) & (F.log2(share * rows / F.col("texts")) >= min_bits)).select("entity", "term")
    leaks = stored(leaks, "leaks")

    telling = meetings.join(leaks, "entity").groupBy("text_id").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("terms"), F.lit(r")(?![\p{L}\p{N}])"))
    marked = every.join(telling, "text_id", "left")
    # A word inside an address or number is part of that span already.
    words_found = F.when(F.col("terms").isNotNull() & F.col("text").isNotNull(), spans(F.col("text"), pattern, "term")).otherwise(none)
    ids = F.filter("ids", lambda s: shape_of(s["match"]).isin(shapes)) if shapes else none
    return marked.select("doc_id", "spans", words_found.alias("words"), ids.alias("ids"), F.coalesce("text", "plain").alias("text")) \
        .select("doc_id", F.concat("spans", F.array_sort(F.concat("ids", _apart("words", "spans")))).alias("spans"), "text") \
        .select("doc_id", "spans", redacted(F.col("text"), F.col("spans")).alias("text"))


def _apart(found: str, others: str) -> Column:
    """The spans of one column that overlap none of another."""
    return F.filter(found, lambda t: ~F.exists(others, lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def redacted(text: Column, found: Column) -> Column:
    """``text`` with its kind in brackets for each piece of personal data, and without telling
    terms. Pieces that overlap are replaced as one, named by the first."""
    def replace(at: Column, span: Column, cut: Callable[[Column, Column], Column]) -> tuple[Column, Column]:
        before = cut(at, span["start"] - at)
        name = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.concat(before, name)).otherwise("")

    by_place = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    whole = _with(_walk(by_place, replace, "string", text), lambda done: F.concat(
        F.array_join(done["done"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(found) == 0, text).otherwise(whole)


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
