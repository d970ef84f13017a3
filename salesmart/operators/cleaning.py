"""Parsing and cleaning of the landed feed.

The cleaning steps run in a fixed order, and the order is part of the meaning:

1. drop lines whose date is missing or not a real ``yyyy-MM-dd`` date;
2. keep the first remaining line of each transaction in file order
   (ascending ``batch_id``, ``line_no``);
3. drop lines whose quantity, unit price or *supplied* total is missing or not
   above zero;
4. recompute the total as quantity x unit price.

So a transaction whose first valid-date copy has quantity 0 vanishes even when a
later copy is fine. Step 2 is a grouped ``min`` over ``(batch_id, line_no, ...)``,
which Spark combines map-side before the shuffle: a transaction id landed many
times (resends, appended repeats) is reduced per partition and never piles up
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.functions import blank_to_null, parse_date, parse_decimal, parse_int, title_case
from salesmart.schemas import FEED_COLUMNS, LINEAGE_COLUMNS

TEXT_COLUMNS = ("customer_id", "gender", "product_category", "region")
CLEAN_COLUMNS = FEED_COLUMNS
ORDER_KEY = ("batch_id", "line_no")
FURTHER = "further"


def typed_columns(params: Params = DEFAULT) -> dict[str, Column]:
    """Parse expressions for the non-text fields of a landed line."""
    return {
        "date": parse_date("date", params.date_formats),
        "age": parse_int("age"),
        "quantity": parse_int("quantity"),
        "price_per_unit": parse_decimal("price_per_unit", 12, 2),
        "total_amount": parse_decimal("total_amount", 18, 2),
    }


def extract_feed(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every landed line with typed values; unparsable values become null, no row is dropped.

    Text columns pass through unchanged. Dates must be real dates in one of
    ``params.date_formats``; ages and quantities are whole numbers; prices and
    totals are plain decimals held to two places (half away from zero). A struct
    ``further`` with other columns of the export goes along unchanged.
    """
    typed = typed_columns(params)
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c)
                        for c in (*FEED_COLUMNS, *LINEAGE_COLUMNS, *further_columns(raw))])


def further_columns(rows: DataFrame) -> list[str]:
    """``further`` if the feed was read with the other columns of its export."""
    return [c for c in rows.columns if c == FURTHER]


def trim_text(parsed: DataFrame) -> DataFrame:
    """Strip white space from the text columns; empty text becomes null."""
    return parsed.withColumns({c: blank_to_null(c) for c in TEXT_COLUMNS})


def is_positive(values: dict[str, Column] | None = None) -> Column:
    """Step 3's test on the supplied values, by default the columns of their names; a null fails."""
    quantity, price, total = ((values or {}).get(c, F.col(c)) for c in ("quantity", "price_per_unit", "total_amount"))
    return F.coalesce((quantity > 0) & (price > 0) & (total > 0), F.lit(False))


def first_copies(valid: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: its first line in file order.

    ``min`` over a struct led by ``(batch_id, line_no)`` picks the earliest line and
    carries the rest of its columns with it; lines equal in both are copies.
    """
    rest = [c for c in valid.columns if c not in ("transaction_id", *ORDER_KEY)]
    return (valid.groupBy("transaction_id")
            .agg(F.min(F.struct(*ORDER_KEY, *rest)).alias("_first"))
            .select("transaction_id", *[F.col(f"_first.{c}").alias(c) for c in (*ORDER_KEY, *rest)]))


def standardize_text(df: DataFrame) -> DataFrame:
    """Title-case gender, category and region; upper-case the customer id."""
    return df.withColumns({
        "customer_id": F.upper("customer_id"),
        "gender": title_case("gender"),
        "product_category": title_case("product_category"),
        "region": title_case("region"),
    })


def recompute_total(df: DataFrame) -> DataFrame:
    """Overwrite the supplied total with quantity x unit price, exactly."""
    exact = F.col("quantity").cast("decimal(10,0)") * F.col("price_per_unit")
    return df.withColumn("total_amount", exact.try_cast("decimal(18,2)"))


def kept_lines(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The line kept of each transaction after steps 1 to 3, with its supplied total."""
    parsed = trim_text(extract_feed(raw, params))
    return first_copies(parsed.filter(F.col("date").isNotNull())).filter(is_positive())


def clean_rows(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The clean rows with their lineage (``batch_id``, ``line_no``, ``loaded_at`` of
    the kept line), which the dimensions and audits need for file order."""
    kept = kept_lines(raw, params)
    return standardize_text(recompute_total(kept)).select(*CLEAN_COLUMNS, *LINEAGE_COLUMNS, *further_columns(raw))


def judged_transactions(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every transaction of the feed and what cleaning makes of it, in one scan and one shuffle.

    ``step`` is ``kept`` for the rows of :func:`clean_rows`, ``not_positive`` for those that step 3
    drops, and ``bad_date`` where no line has a date. ``lines`` and ``dated_lines`` count the
    transaction's lines, so that :func:`audit_of` needs no second look at the feed."""
    # Of the supplied total only the test matters, since the total is recomputed.
    parsed = trim_text(extract_feed(raw, params)).withColumn("positive", is_positive()).drop("total_amount")
    dated = F.col("date").isNotNull()
    rest = [c for c in parsed.columns if c not in ("transaction_id", *ORDER_KEY)]
    firsts = parsed.groupBy("transaction_id").agg(
        F.min(F.when(dated, F.struct(*ORDER_KEY, *rest))).alias("_first"),
        F.count(F.lit(1)).alias("lines"), F.count_if(dated).alias("dated_lines"))
    step = F.when(F.col("date").isNull(), "bad_date").when(F.col("positive"), "kept").otherwise("not_positive")
    judged = firsts.select("transaction_id", "_first.*", "lines", "dated_lines").withColumn("step", step)
    return standardize_text(recompute_total(judged)).select(
        *CLEAN_COLUMNS, *LINEAGE_COLUMNS, *further_columns(raw), "lines", "dated_lines", "step")


def audit_of(judged: DataFrame) -> DataFrame:
    """The row of :func:`clean_audit` from the stored :func:`judged_transactions`."""
    counts = {
        "rows_in": F.sum("lines"), "dropped_bad_date": F.sum(F.col("lines") - F.col("dated_lines")),
        "dropped_duplicate": F.sum(F.greatest(F.col("dated_lines") - 1, F.lit(0))),
        "dropped_not_positive": F.count_if(F.col("step") == "not_positive"), "rows_kept": F.count_if(F.col("step") == "kept")}
    return judged.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()])


def clean_feed(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The ten cleaned columns of each surviving transaction."""
    return clean_rows(raw, params).select(*CLEAN_COLUMNS)


def clean_audit(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows read, dropped at each cleaning step, and kept, in one scan and one shuffle.

    ``rows_in = dropped_bad_date + dropped_duplicate + dropped_not_positive + rows_kept``.
    """
    parsed = extract_feed(raw, params)
    valid = F.col("date").isNotNull()
    per_id = parsed.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(valid).alias("n_valid"),
        F.min(F.when(valid, F.struct(*ORDER_KEY, is_positive().alias("ok")))).alias("first"),
    )
    return per_id.agg(
        F.sum("n").alias("rows_in"),
        F.sum(F.col("n") - F.col("n_valid")).alias("dropped_bad_date"),
        F.sum(F.greatest(F.col("n_valid") - 1, F.lit(0))).alias("dropped_duplicate"),
        F.count_if(F.col("first.ok") == F.lit(False)).alias("dropped_not_positive"),
        F.count_if(F.col("first.ok")).alias("rows_kept"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "rows_in", "dropped_bad_date", "dropped_duplicate", "dropped_not_positive", "rows_kept")])


def quarantine_rows(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every landed line that cleaning rejects, unchanged, with the step that rejected it.

    ``reason`` is ``bad_date`` (step 1), ``duplicate`` (step 2, including extra
    copies of the kept line) or ``not_positive`` (step 3). Lines are matched to their
    transaction's first key by a join rather than a window, so a transaction landed
    very many times is spread by the skew-aware join instead of sorted in one task.
    Kept lines that landed once leave right after the join; only the others are grouped
    to tell the copies of a line apart.
    """
    typed = typed_columns(params)
    dated = raw.select("transaction_id", *ORDER_KEY, typed["date"].alias("_date")).filter(F.col("_date").isNotNull())
    first_key = dated.groupBy(F.col("transaction_id").alias("_id")).agg(
        F.min(F.struct(*ORDER_KEY)).alias("_key"), F.count(F.lit(1)).alias("_lines"))
    checked = raw.select("*", typed["date"].isNotNull().alias("_dated"), is_positive(typed).alias("_ok"))
    step = (F.when(~F.col("_dated"), "bad_date").when(F.struct(*ORDER_KEY) != F.col("_key"), "duplicate")
            .when(~F.col("_ok"), "not_positive").otherwise("kept"))
    # Lines without an id count as one transaction, here as in the cleaning itself.
    lines = (checked.join(first_key, F.col("transaction_id").eqNullSafe(F.col("_id")), "left").withColumn("_step", step)
             .filter((F.col("_step") != "kept") | (F.col("_lines") > 1))
             .groupBy(*raw.columns, "_step").agg(F.count(F.lit(1)).cast("int").alias("_copies")))
    # Of equal lines at the first key, one is kept or not positive and the others repeat it.
    reasons = (F.when(F.col("_step").isin("bad_date", "duplicate"), F.array_repeat("_step", F.col("_copies")))
               .otherwise(F.concat(F.array("_step"), F.array_repeat(F.lit("duplicate"), F.col("_copies") - 1))))
    return lines.select(*raw.columns, F.explode(reasons).alias("reason")).filter("reason != 'kept'")
