"""Every check passes on a table that obeys it and fails on one broken for it."""

import datetime as dt
from decimal import Decimal

from salesmart.operators import quality

FACT = "transaction_id bigint, date_key date, customer_id string, product_id bigint, region_id int, " \
       "quantity int, price_per_unit decimal(12,2), total_amount decimal(18,2), profit decimal(21,4)"


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def _row(tid, region=1, total="10.00", qty=1, day=dt.date(2023, 1, 1), customer="C1", product=1):
    return (tid, day, customer, product, region, qty, Decimal("10.00"), None if total is None else Decimal(total),
            None if total is None else Decimal(total) * Decimal("0.3"))


def _status(df):
    return {(r.check, r.table_name): (r.observed, r.passed) for r in df.collect()}


def test_not_null_and_ranges(spark):
    good = _fact(spark, [_row(1), _row(2)])
    bad = _fact(spark, [_row(1, region=None, total=None), _row(2, qty=-1, total="-5.00", day=dt.date(2030, 1, 1))])
    customers = spark.createDataFrame([("C1", "Male", 30, "25-34"), ("C2", "Male", 99, None)],
                                      "customer_id string, gender string, age int, age_group string")
    products = spark.createDataFrame([(1, "Toys", Decimal("1.00")), (2, "Toys", Decimal("-1.00"))],
                                     "product_id bigint, category string, price_per_unit decimal(12,2)")
    assert all(p for _, p in _status(quality.check_not_null(good)).values())
    s = _status(quality.check_not_null(bad))
    assert s[("not_null:total_amount", "fact_sales")] == (1.0, False)
    assert s[("not_null:region_id", "fact_sales")] == (1.0, False)
    r = _status(quality.check_ranges(bad, customers, products))
    assert r[("positive_total", "fact_sales")] == (1.0, False)
    assert r[("positive_quantity", "fact_sales")] == (1.0, False)
    assert r[("date_in_range", "fact_sales")] == (1.0, False)
    assert r[("age_in_range", "dim_customers")] == (1.0, False)
    assert r[("positive_price", "dim_products")] == (1.0, False)


def test_unique_foreign_keys_and_reconciliation(spark):
    fact = _fact(spark, [_row(1), _row(1, product=9), _row(3, customer=None)])
    dims = {
        "fact_sales": fact,
        "dim_customers": spark.createDataFrame([("C1",), (None,)], "customer_id string"),
        "dim_products": spark.createDataFrame([(1,)], "product_id bigint"),
        "dim_date": spark.createDataFrame([(dt.date(2023, 1, 1),)], "date_key date"),
        "dim_region": spark.createDataFrame([(1, "A"), (1, "B")], "region_id int, region_name string"),
        "agg_monthly_kpis": spark.createDataFrame([("2023-01", Decimal("20.00"))], "year_month string, total_revenue decimal(28,2)"),
        "agg_category_performance": spark.createDataFrame([("2023-01", None), ("2023-01", None)], "year_month string, category string"),
        "agg_region_performance": spark.createDataFrame([("2023-01", "A", Decimal("30.00"))],
                                                        "year_month string, region_name string, revenue decimal(28,2)"),
    }
    u = _status(quality.check_unique(dims))
    assert u[("unique", "fact_sales")] == (1.0, False)
    assert u[("unique", "dim_region")] == (1.0, False)
    assert u[("unique", "agg_category_performance")] == (1.0, False)
    assert u[("unique", "dim_customers")] == (0.0, True)
    fk = _status(quality.check_foreign_keys(dims))
    assert fk[("fk_customer", "fact_sales")] == (1.0, False)
    assert fk[("fk_product", "fact_sales")] == (1.0, False)
    assert fk[("fk_date", "fact_sales")] == (0.0, True)
    rec = _status(quality.check_reconciliation(dims))
    assert rec[("revenue_vs_monthly", "agg_monthly_kpis")] == (10.0, False)
    assert rec[("revenue_vs_products", "dim_products")] == (10.0, False)
    assert rec[("revenue_vs_regions", "agg_region_performance")] == (0.0, True)


def test_bounds_and_coverage(spark):
    empty = _fact(spark, [])
    assert _status(quality.check_metric_bounds(empty))[("avg_order_value", "fact_sales")][1] is False
    assert _status(quality.check_metric_bounds(_fact(spark, [_row(1, total="30.00")])))[("avg_order_value", "fact_sales")] == (30.0, True)
    months = spark.createDataFrame([(f"2023-{m:02d}",) for m in range(1, 12)] + [("2022-12",)], "year_month string")
    assert _status(quality.check_period_coverage(months))[("months_in_year", "agg_monthly_kpis")] == (11.0, False)
