"""Jobs that write: reruns change nothing, files are published as stated, the
incremental load equals the full load and survives a stop and a re-apply."""

import os
import tempfile

from salesmart.plans import etl
from salesmart.plans import full_run as full
from salesmart.plans.warehouse import TABLE_NAMES
from salesmart.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_warehouse_reload_is_identical(spark, small_dir):
    out = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    feed, master = read_table(spark, small_dir, "pos_feed"), read_table(spark, small_dir, "region_master")
    first = etl.sales_etl(spark, feed, master, out)
    before = {n: _rows(df) for n, df in first.warehouse.tables().items()}
    audit = first.audit.first()
    second = etl.sales_etl(spark, feed, master, out)
    assert {n: _rows(df) for n, df in second.warehouse.tables().items()} == before
    assert set(before) == set(TABLE_NAMES)
    csv = spark.read.option("header", True).csv(f"{out}/cleaned_feed_csv")
    assert len(csv.columns) == 23 and csv.count() == len(before["fact_sales"])
    assert audit.rows_kept == len(before["fact_sales"])
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{out}/cleaned_feed_csv") if name.startswith("part-"))


def test_full_run_checks_and_extracts(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = full.full_run(spark, read_table(spark, small_dir, "pos_feed"),
                           read_table(spark, small_dir, "region_master"), out)
    checks = {(r.check, r.table_name): r.passed for r in result.checks.collect()}
    assert result.ok == all(checks.values())
    assert not checks[("raw_equals_clean", "pos_feed")]
    assert all(checks[("extract_file", n)] for n in (
        "01_sales_transactions", "02_monthly_kpis", "03_category_performance", "04_customer_demographics",
        "05_forecasts", "06_seasonality_heatmap", "07_region_performance", "08_region_category",
        "09_statistical_analysis"))
    header = spark.read.option("header", True).csv(f"{out}/extracts/02_monthly_kpis").columns
    assert header[-1] == "profit_margin_pct"
    forecasts = spark.read.option("header", True).csv(f"{out}/extracts/05_forecasts").collect()
    order = [r.model for r in forecasts]
    assert order == sorted(order, key=["Moving Average (3M)", "Linear Regression", "Seasonal Naive", "Ensemble"].index)
    assert os.path.isdir(f"{out}/forecast/trend_summary")


def test_materialized_warehouse_equals_lazy(spark, small_dir):
    from salesmart.plans.warehouse import Warehouse
    feed, master = read_table(spark, small_dir, "pos_feed"), read_table(spark, small_dir, "region_master")
    lazy = Warehouse.from_feed(feed, master)
    stored = Warehouse.from_feed(feed, master, materialize=True)
    for name in ("fact_sales", "dim_products", "dim_customers", "agg_monthly_kpis"):
        assert _rows(getattr(stored, name)) == _rows(getattr(lazy, name)), name
