"""Stock plans and repeat purchases on small made-up sales."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import loyalty, stock


def test_stock_plan(spark):
    sale = lambda region, category, month, units: (region, category, 5, dt.date(2024, month, 3), units)
    clean = spark.createDataFrame(
        [sale("Highmoor", "Toys", 1, 4), sale("Highmoor", "Toys", 1, 2), sale("Highmoor", "Toys", 3, 6), sale("Dunmere", "Toys", 4, 9),
         sale(None, "Toys", 4, 1), sale("Highmoor", None, 2, 1), sale("Highmoor", "Toys", 7, 99)],
        "region string, product_category string, price_per_unit int, date date, quantity int")
    plan = stock.stock_plan(stock.monthly_units(clean)).orderBy("year_month").collect()
    toys = [r for r in plan if r.region_name == "Highmoor"]
    # Months 6, 0, 6, 0: mean of the last three 2, line 6, 4.8, ... falling by 1.2, seasonal mean 3.
    assert [r.year_month for r in toys] == [f"2024-{m:02}" for m in range(5, 11)]
    assert toys[0].expected_units == pytest.approx((2 + 0 + 3) / 3) and toys[0].stock_units == pytest.approx((2 + 0 + 3) / 3 * 1.1)
    assert sum(r.peak for r in toys) == 1 and all(r.expected_units >= 0 for r in toys)
    short = [r for r in plan if r.region_name == "Dunmere"]  # one month has no trend
    assert len(short) == 6 and all(r.expected_units is None and not r.peak for r in short)


def test_repeat_purchases(spark):
    # Regulars buy every month, others bought once.
    rows = [(f"R{i}", dt.date(y, m, 1 + i % 9)) for i in range(60) for y in (2022, 2023) for m in range(1, 13)]
    rows += [(f"O{i}", dt.date(2022, 1 + i % 12, 5)) for i in range(60)] + [(None, dt.date(2023, 1, 1))]
    later = [(f"O{i}", dt.date(2024, 1, 1)) for i in range(60)]
    sales = lambda r: loyalty.purchase_days(spark.createDataFrame(r, "customer_id string, date_key date"))
    def score(r):
        days = sales(r)
        return {x.customer_id: x for x in loyalty.score_customers(days, loyalty.learn_repeat_purchases(days, "2024-01-01"), "2024-01-01").collect()}
    got = score(rows)
    assert len(got) == 120 and got["R1"].orders == 24 and not got["R1"].bought
    assert got["R1"].score > 0.7 and got["O1"].score < 0.3
    with_later = score(rows + later)
    assert with_later["O1"].bought and {k: r.score for k, r in with_later.items()} == {k: r.score for k, r in got.items()}
    model = loyalty.learn_repeat_purchases(sales(rows[:1]), "2020-01-01")
    assert model.where(F.col("probability") == 0.5).count() == loyalty.ORDER_BANDS * loyalty.IDLE_BANDS
