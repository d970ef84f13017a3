"""A stored warehouse is opened from its path alone, answers SQL by table name, and its
reports add up."""

import datetime as dt

import pytest

from salesmart import runs
from salesmart.operators import dashboard
from salesmart.plans import etl
from salesmart.plans.warehouse import TABLE_NAMES, Warehouse, warehouse_sql
from salesmart.sources.tables import read_table


@pytest.fixture(scope="module")
def path(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("stored") / "warehouse")
    etl.sales_etl(spark, read_table(spark, small_dir, "pos_feed"), read_table(spark, small_dir, "region_master"), out)
    return out


def test_every_table_answers_by_name(spark, path):
    stored = Warehouse.read(spark, path)
    for name in TABLE_NAMES:
        assert warehouse_sql(spark, path, f"SELECT count(*) FROM {name}").first()[0] == getattr(stored, name).count()
    assert stored.enriched.count() == stored.fact_sales.count()


def test_like_sales_are_stored_side_by_side(spark, path):
    for file in spark.read.parquet(f"{path}/transactions/step=kept").inputFiles():
        dates = [r.date for r in spark.read.parquet(file).collect()]
        assert dates == sorted(dates)


def test_weekends_by_state_add_up_to_region_revenue(spark, path, small_dir):
    states = warehouse_sql(spark, path, runs.WEEKENDS_BY_STATE).collect()
    assert sum(r.revenue for r in states) == sum(r.revenue for r in runs.region_revenue(spark, small_dir).collect())
    assert all(0 <= r.weekend_revenue <= r.revenue for r in states)


def test_cross_tab_keeps_unlisted_categories(spark):
    rows = [("North", "Toys", 5.0), ("North", None, 2.0), ("North", "Garden", 1.0), ("South", None, 4.0)]
    got = dashboard.region_category_matrix(spark.createDataFrame(rows, "region_name string, category string, revenue double"), ("Toys",))
    assert {r.region_name: (r.Toys, r.other) for r in got.collect()} == {"North": (5, 3), "South": (None, 4)}


def test_month_matrix_of_some_classes(spark):
    rows = [("North", 1, 10.0, "Peak"), ("North", 2, 3.0, "Normal")]
    index = spark.createDataFrame(rows, "region_name string, month int, revenue double, trend string")
    row = dashboard.region_month_matrix(index, ("Peak",)).first()
    assert (row.january, row.february) == (10.0, None)


def test_forecast_table_filters(spark):
    from salesmart.operators.forecast import forecast_by_model
    rows = [(dt.date(2024, m, 1), f"2024-0{m}", 1.0, model, None, None, 0.5, 1.5) for m in (1, 2, 3) for model in ("A", "B")]
    table = spark.createDataFrame(rows, "date date, year_month string, predicted_revenue double, model string, slope double, "
                                        "intercept double, lower_ci double, upper_ci double")
    assert forecast_by_model(table, ("A",), "2024-02-01", "2024-03-01").count() == 2
