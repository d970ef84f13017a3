import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import (
    age_band, blank_to_null, calendar_columns, parse_date, parse_decimal, parse_int,
    round_half_even, round_half_up, strip_ws, title_case,
)


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_title_case_follows_letter_runs(spark):
    cases = {
        "men's footwear": "Men'S Footwear", "décor": "Décor", "HOME & kitchen": "Home & Kitchen",
        "e-commerce": "E-Commerce", "x2y": "X2Y", "": "", "already Title": "Already Title",
    }
    for raw, want in cases.items():
        assert _one(spark, title_case, raw) == want, raw
    assert _one(spark, title_case, None) is None


def test_strip_handles_unicode_white_space(spark):
    assert _one(spark, strip_ws, "\t  Beauty 　\n") == "Beauty"
    assert _one(spark, blank_to_null, " \t ") is None
    assert _one(spark, blank_to_null, " a b ") == "a b"


def test_parse_numbers(spark):
    assert _one(spark, parse_int, " 12 ") == 12
    for bad in ("1.5", "two", "", "NA", "1e3", "+3"):
        assert _one(spark, parse_int, bad) is None, bad
    assert _one(spark, parse_int, "-3") == -3
    assert _one(spark, lambda c: parse_decimal(c, 12, 2), "49.990") == Decimal("49.99")
    assert _one(spark, lambda c: parse_decimal(c, 12, 2), "49.995") == Decimal("50.00")
    assert _one(spark, lambda c: parse_decimal(c, 12, 2), "-0.005") == Decimal("-0.01")
    for bad in ("12,50", ".5", "5.", "n/a", "1e3"):
        assert _one(spark, lambda c: parse_decimal(c, 12, 2), bad) is None, bad


def test_clean_text_is_not_stripped_first(spark):
    """Stripping every value took most of the time of reading a feed."""
    for parse in (blank_to_null, parse_int, parse_decimal, parse_date):
        plan = spark.range(1).select(F.col("id").cast("string").alias("v")).select(parse("v").alias("r"))
        text = plan._jdf.queryExecution().analyzed().toString()
        assert "CASE WHEN" in text and text.index("THEN") < text.index("trim("), parse
    for end in ("\n", "\x85", "\u2028", "\u3000"):
        assert _one(spark, parse_int, f"12{end}") == 12
        assert _one(spark, parse_decimal, f"1.5{end}") == Decimal("1.50")
        assert _one(spark, parse_date, f"2023-02-28{end}") == dt.date(2023, 2, 28)
        assert _one(spark, blank_to_null, f"é{end}") == "é" and _one(spark, blank_to_null, end) is None


def test_parse_dates(spark):
    assert _one(spark, parse_date, " 2023-02-28 ") == dt.date(2023, 2, 28)
    for bad in ("2023-02-30", "05/01/2023", "not recorded", "2023-1-5", ""):
        assert _one(spark, parse_date, bad) is None, bad
    assert _one(spark, lambda c: parse_date(c, ("yyyy-MM-dd", "dd/MM/yyyy")), "05/01/2023") == dt.date(2023, 1, 5)


def test_calendar_and_bands(spark):
    row = (spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date")
           .select(*[v.alias(k) for k, v in calendar_columns(F.col("d")).items()]).first())
    assert (row.week, row.day_of_week, row.day_name, row.is_weekend) == (52, 6, "Sunday", 1)
    assert (row.month_name, row.year_month, row.quarter) == ("January", "2023-01", 1)
    ages = {17: None, 18: "18-24", 24: "18-24", 25: "25-34", 54: "45-54", 55: "55+", 120: "55+", 121: None}
    for age, band in ages.items():
        assert _one(spark, age_band, age, "int") == band, age


def test_rounding_rules(spark):
    assert _one(spark, round_half_up, 2.345, "double") == 2.35
    assert _one(spark, round_half_up, -2.345, "double") == -2.35
    assert _one(spark, round_half_even, 0.125, "double") == 0.12
    assert _one(spark, round_half_even, 0.375, "double") == 0.38
    assert str(_one(spark, round_half_even, -0.001, "double")) == "0.0"
