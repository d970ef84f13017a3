"""Approximate queries within their stated error bounds, against exact answers."""

from pyspark.sql import functions as F

from salesmart import runs


def test_approx_monthly_customers_within_bound(spark, mid_dir):
    approx = {r.year_month: r.approx_customers for r in runs.approx_monthly_customers(spark, mid_dir).collect()}
    exact = {r.year_month: r.unique_customers for r in runs.agg_monthly_kpis(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    for ym, n in exact.items():
        assert abs(approx[ym] - n) <= (2 if n < 40 else 0.05 * n), ym


def test_order_value_quantiles_rank_error(spark, mid_dir):
    q = runs.order_value_quantiles(spark, mid_dir)
    clean = runs.clean_feed(spark, mid_dir).select("product_category", F.col("total_amount").cast("double").alias("v"))
    values = {}
    for r in clean.collect():
        values.setdefault(r.product_category, []).append(r.v)
    for row in q.collect():
        vs = values[row.product_category]
        n = len(vs)
        assert row.orders == n
        assert row.p50 <= row.p90 <= row.p99
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in vs if x < v)
            upto = sum(1 for x in vs if x <= v)
            assert below <= p * n + 0.01 * n and upto >= p * n - 0.01 * n, (row.product_category, p)
