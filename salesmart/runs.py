"""Named reports and jobs over a folder of landed tables.

Each function takes a session and the folder holding ``pos_feed.parquet``,
``feed_files.parquet``, ``region_master.parquet`` and ``saved_views.parquet``, and
returns a DataFrame. Reports are lazy; jobs that must write (the load, extracts,
forecasts, quarantine, rollups) write under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import DEFAULT
from salesmart.operators import (
    audit, cleaning, customers, dashboard, dimensions, discounts, features, forecast, kpis, loyalty, periods, quality, report, stats,
    stock,
)
from salesmart.plans import etl, extracts, forecasting, incremental, withdraw
from salesmart.plans import full_run as full
from salesmart.plans.warehouse import Warehouse
from salesmart.plans.warehouse import warehouse_sql as stored_warehouse_sql
from salesmart.session import broadcast_if_small, scratch_path
from salesmart.sources.sinks import read_csv_folder, write_table
from salesmart.sources.tables import read_table

P = DEFAULT


def _feed(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "pos_feed")


def _wh(spark: SparkSession, d: str, materialize: bool = False) -> Warehouse:
    """The warehouse; with ``materialize`` the feed is cleaned once for all that reads its tables."""
    return Warehouse.from_feed(_feed(spark, d), read_table(spark, d, "region_master"), P, materialize=materialize)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{scratch_path(spark, name)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def _forecasts(wh: Warehouse) -> DataFrame:
    return forecast.forecast_all_models(forecast.monthly_series(wh.agg_monthly_kpis, P.before), (), P)


def _region_index(wh: Warehouse) -> DataFrame:
    return stats.region_seasonal_index(wh.fact_sales, wh.dim_date, wh.dim_region, P)


# Landing and cleaning

def feed_extract(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.extract_feed(_feed(spark, d), P)


def normalize_headers(spark: SparkSession, d: str) -> DataFrame:
    return audit.normalize_headers(read_table(spark, d, "feed_files"))


def clean_feed(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_feed(_feed(spark, d), P)


def clean_audit(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_audit(_feed(spark, d), P)


def quarantine_rows(spark: SparkSession, d: str) -> DataFrame:
    return _written(spark, cleaning.quarantine_rows(_feed(spark, d), P), "quarantine")


def enriched_feed(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    path = f"{scratch_path(spark, 'cleaned_feed')}/cleaned_feed_csv"
    etl.write_enriched_csv(wh.enriched, path)
    return read_csv_folder(spark, path, wh.enriched.schema)


def feed_file_audit(spark: SparkSession, d: str) -> DataFrame:
    feed = _feed(spark, d)
    return audit.feed_file_audit(read_table(spark, d, "feed_files"), feed, cleaning.clean_rows(feed, P))


def duplicate_transactions(spark: SparkSession, d: str) -> DataFrame:
    return audit.duplicate_transactions(_feed(spark, d), P)


def kpi_restatements(spark: SparkSession, d: str) -> DataFrame:
    return audit.kpi_restatements(_feed(spark, d), P)


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return audit.late_arrivals(cleaning.clean_rows(_feed(spark, d), P), P)


# Star schema and rollups

def region_dim_upsert(spark: SparkSession, d: str) -> DataFrame:
    return _written(spark, dimensions.region_dimension(read_table(spark, d, "region_master"), P), "dim_region")


def dim_date(spark: SparkSession, d: str) -> DataFrame:
    return _wh(spark, d).dim_date


def dim_customers(spark: SparkSession, d: str) -> DataFrame:
    return _wh(spark, d).dim_customers


def dim_products(spark: SparkSession, d: str) -> DataFrame:
    return _wh(spark, d).dim_products


def fact_sales(spark: SparkSession, d: str) -> DataFrame:
    return _wh(spark, d).fact_sales


def sales_transactions(spark: SparkSession, d: str) -> DataFrame:
    return _wh(spark, d).sales_transactions(P)


def agg_monthly_kpis(spark: SparkSession, d: str) -> DataFrame:
    return _written(spark, _wh(spark, d).agg_monthly_kpis, "agg_monthly_kpis")


def agg_category_performance(spark: SparkSession, d: str) -> DataFrame:
    return _written(spark, _wh(spark, d).agg_category_performance, "agg_category_performance")


def agg_region_performance(spark: SparkSession, d: str) -> DataFrame:
    return _written(spark, _wh(spark, d).agg_region_performance, "agg_region_performance")


# KPIs

def revenue_summary(spark: SparkSession, d: str) -> DataFrame:
    return kpis.revenue_summary(_wh(spark, d).fact_sales)


def monthly_growth(spark: SparkSession, d: str) -> DataFrame:
    return kpis.monthly_growth(_wh(spark, d).agg_monthly_kpis)


def category_revenue(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.category_revenue(wh.fact_sales, wh.dim_products)


def region_revenue(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.region_revenue(wh.fact_sales, wh.dim_region)


def region_category(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.region_category(wh.fact_sales, wh.dim_region, wh.dim_products)


def region_category_profit(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.region_category_profit(wh.fact_sales, wh.dim_region, wh.dim_products)


def region_monthly(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.region_monthly(wh.fact_sales, wh.dim_region, wh.dim_date)


def gender_revenue(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.gender_revenue(wh.fact_sales, wh.dim_customers)


def age_group_revenue(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.age_group_revenue(wh.fact_sales, wh.dim_customers)


def month_of_year_revenue(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.month_of_year_revenue(wh.fact_sales, wh.dim_date)


def repeat_buyers(spark: SparkSession, d: str) -> DataFrame:
    return kpis.repeat_buyers(_wh(spark, d).fact_sales)


def monthly_repeat_buyers(spark: SparkSession, d: str) -> DataFrame:
    return kpis.monthly_repeat_buyers(_wh(spark, d).fact_sales)


def customer_demographics(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.customer_demographics(wh.fact_sales, wh.dim_customers, wh.dim_region)


def seasonality_heatmap(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return kpis.seasonality_heatmap(wh.fact_sales, wh.dim_date, wh.dim_products)


def approx_monthly_customers(spark: SparkSession, d: str) -> DataFrame:
    return kpis.approx_monthly_customers(_wh(spark, d).enriched)


def order_value_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return kpis.order_value_quantiles(cleaning.clean_feed(_feed(spark, d), P))


# Statistics

def trend_by_region(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return stats.trend_by_region(wh.fact_sales, wh.dim_region, wh.dim_date, P)


def seasonal_index(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return stats.seasonal_index(wh.fact_sales, wh.dim_date, P)


def region_comparison(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return stats.region_comparison(wh.fact_sales, wh.dim_region, wh.dim_date, P)


def region_seasonal_index(spark: SparkSession, d: str) -> DataFrame:
    return _region_index(_wh(spark, d))


def trend_summary(spark: SparkSession, d: str) -> DataFrame:
    return stats.trend_summary(forecast.monthly_series(_wh(spark, d).agg_monthly_kpis, P.before))


# Customers

def cohort_retention(spark: SparkSession, d: str) -> DataFrame:
    return customers.cohort_retention(_wh(spark, d).fact_sales)


def customer_segments(spark: SparkSession, d: str) -> DataFrame:
    totals = customers.customer_totals(_wh(spark, d).fact_sales)
    return customers.customer_segments(_written(spark, totals, "customer_totals"))


def category_cross_sell(spark: SparkSession, d: str) -> DataFrame:
    return customers.category_cross_sell(clean_feed(spark, d))


def customer_history(spark: SparkSession, d: str) -> DataFrame:
    return customers.customer_history(features.enrich(cleaning.clean_rows(_feed(spark, d), P), P))


def repeat_purchase_scores(spark: SparkSession, d: str, cutoff: str = "2024-04-01") -> DataFrame:
    """Learn from earlier purchases, store the model, and score every customer with it."""
    days = _written(spark, loyalty.purchase_days(_wh(spark, d).fact_sales), "purchase_days")
    model = _written(spark, loyalty.learn_repeat_purchases(days, cutoff), "repeat_purchase_model")
    return loyalty.score_customers(days, model, cutoff)


def till_discounts(spark: SparkSession, d: str) -> DataFrame:
    return discounts.till_discounts(_feed(spark, d), P)


def period_kpis(spark: SparkSession, d: str) -> DataFrame:
    """Store the monthly summaries, then answer every period from them alone."""
    wh = _wh(spark, d)
    summaries = _written(spark, periods.monthly_summaries(wh.fact_sales, wh.dim_region), "monthly_summaries")
    return periods.period_kpis(summaries, periods.all_periods(summaries))


# Forecasts

def _company_and_regions(spark: SparkSession, d: str) -> DataFrame:
    """The monthly series of all sales, whose region is null, and of each region."""
    wh = _wh(spark, d)
    regions = forecast.keyed_series(wh.agg_region_performance, "region_name", "revenue", P.before)
    company = forecast.monthly_series(wh.agg_monthly_kpis, P.before).withColumn("region_name", F.lit(None).cast("string"))
    return _written(spark, regions.unionByName(company.select(regions.columns)), "monthly_series")


def forecast_backtest(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_backtest(_company_and_regions(spark, d), ("region_name",), params=P)


def forecast_bands(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_bands(_company_and_regions(spark, d), ("region_name",), params=P)


def seasonal_decomposition(spark: SparkSession, d: str) -> DataFrame:
    return stats.seasonal_decomposition(_company_and_regions(spark, d), "region_name")


def monthly_series(spark: SparkSession, d: str) -> DataFrame:
    return forecast.monthly_series(_wh(spark, d).agg_monthly_kpis, P.before)


def _series(spark: SparkSession, d: str) -> DataFrame:
    return monthly_series(spark, d)


def forecast_moving_average(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_moving_average(_series(spark, d), (), P)


def forecast_linear(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_linear(_series(spark, d), (), P)


def forecast_seasonal_naive(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_seasonal_naive(_series(spark, d), (), P)


def forecast_ensemble(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_ensemble(_series(spark, d), (), P)


def forecast_all_models(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_all_models(_series(spark, d), (), P)


def forecast_horizon_total(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_horizon_total(forecast_ensemble(spark, d))


def category_horizon_totals(spark: SparkSession, d: str) -> DataFrame:
    """Projected revenue per category over its forecast horizon, with its band."""
    ensemble = category_forecasts(spark, d).filter(F.col("model") == P.model_names()[3])
    return forecast.forecast_horizon_total(ensemble, ("category",))


def region_forecasts(spark: SparkSession, d: str) -> DataFrame:
    s = forecast.keyed_series(_wh(spark, d).agg_region_performance, "region_name", "revenue", P.before)
    return forecast.forecast_all_models(s, ("region_name",), P)


def category_forecasts(spark: SparkSession, d: str) -> DataFrame:
    s = forecast.keyed_series(_wh(spark, d).agg_category_performance, "category", "revenue", P.before)
    return forecast.forecast_all_models(s, ("category",), P)


def forecast_by_model(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_by_model(forecast_all_models(spark, d))


def stock_plan(spark: SparkSession, d: str) -> DataFrame:
    return stock.stock_plan(_written(spark, stock.monthly_units(clean_feed(spark, d), P.before), "monthly_units"), P)


# Dashboard measures

def kpi_cards(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.kpi_cards(sales_transactions(spark, d))


def customer_share(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.customer_share(sales_transactions(spark, d))


def category_order_share(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.category_order_share(_wh(spark, d).agg_category_performance)


def age_group_order_share(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.age_group_order_share(customer_demographics(spark, d))


def revenue_profit_trend(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.revenue_profit_trend(sales_transactions(spark, d))


def category_margin(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.category_margin(sales_transactions(spark, d))


def category_month_matrix(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.category_month_matrix(seasonality_heatmap(spark, d))


def spend_by_age_group(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.spend_by_age_group(customer_demographics(spark, d))


def spend_by_gender(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.spend_by_gender(customer_demographics(spark, d))


def region_totals(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.region_totals(_wh(spark, d).agg_region_performance)


def region_month_matrix(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.region_month_matrix(region_seasonal_index(spark, d))


def region_category_matrix(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.region_category_matrix(region_category(spark, d), P.categories)


def dashboard_slice(spark: SparkSession, d: str) -> DataFrame:
    """The views look at the sales twice, so these are joined once and stored."""
    views = broadcast_if_small(read_table(spark, d, "saved_views"))
    sales = _wh(spark, d, materialize=True).sales_transactions(P).select(*dashboard.VIEW_COLUMNS)
    return dashboard.dashboard_slice(_written(spark, sales, "view_sales"), views)


def price_distribution(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.price_distribution(sales_transactions(spark, d))


# Report figures

def basket_stats(spark: SparkSession, d: str) -> DataFrame:
    return report.basket_stats(_wh(spark, d).fact_sales)


def month_of_year_change(spark: SparkSession, d: str) -> DataFrame:
    return report.month_of_year_change(month_of_year_revenue(spark, d))


def customer_age_profile(spark: SparkSession, d: str) -> DataFrame:
    return report.customer_age_profile(_wh(spark, d).dim_customers)


# Quality checks

def check_unique(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_unique(_wh(spark, d).tables())


def check_not_null(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, d).fact_sales)


def check_ranges(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return quality.check_ranges(wh.fact_sales, wh.dim_customers, wh.dim_products, P)


def check_row_counts(spark: SparkSession, d: str) -> DataFrame:
    feed = _feed(spark, d)
    wh = _wh(spark, d)
    return quality.check_row_counts(feed, cleaning.clean_feed(feed, P), wh.tables())


def check_foreign_keys(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_foreign_keys(_wh(spark, d).tables())


def check_value_sets(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return quality.check_value_sets(wh.dim_products, wh.agg_region_performance, wh.dim_region,
                                    _forecasts(wh), wh.dim_customers, P)


def check_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_reconciliation(_wh(spark, d).tables())


def check_metric_bounds(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_metric_bounds(_wh(spark, d).fact_sales, P)


def check_period_coverage(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_period_coverage(_wh(spark, d).agg_monthly_kpis, P)


def check_model_outputs(spark: SparkSession, d: str) -> DataFrame:
    wh = _wh(spark, d)
    return quality.check_model_outputs(_forecasts(wh), _region_index(wh), P)


def _published(spark: SparkSession, d: str) -> tuple[DataFrame, str, dict[str, list[str]]]:
    wh = _wh(spark, d, materialize=True)
    ex = extracts.build_extracts(wh, _forecasts(wh), P)
    out = f"{scratch_path(spark, 'extracts')}/extracts"
    return extracts.extract_bundle(spark, ex, out), out, extracts.extract_columns(ex)


def extract_bundle(spark: SparkSession, d: str) -> DataFrame:
    return _published(spark, d)[0]


def check_extracts(spark: SparkSession, d: str) -> DataFrame:
    manifest, out, cols = _published(spark, d)
    return extracts.check_extracts(spark, manifest, out, cols)


# Jobs

def sales_etl(spark: SparkSession, d: str) -> DataFrame:
    out = scratch_path(spark, "warehouse")
    result = etl.sales_etl(spark, _feed(spark, d), read_table(spark, d, "region_master"), out, P)
    return result.warehouse.fact_sales


WEEKENDS_BY_STATE = """
SELECT country, state, year, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(if(is_weekend = 1, total_amount, 0)) AS DECIMAL(28,2)) AS weekend_revenue,
       CAST(sum(if(is_weekend = 1, total_amount, 0)) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE) * 100 AS weekend_share_pct
FROM fact_sales JOIN dim_region USING (region_id) JOIN dim_date USING (date_key)
GROUP BY country, state, year
"""


def warehouse_sql(spark: SparkSession, d: str, statement: str = WEEKENDS_BY_STATE) -> DataFrame:
    """Store the warehouse, then answer ``statement`` from the stored tables alone."""
    out = scratch_path(spark, "warehouse")
    etl.sales_etl(spark, _feed(spark, d), read_table(spark, d, "region_master"), out, P)
    return stored_warehouse_sql(spark, out, statement)


def withdraw_files(spark: SparkSession, d: str, landed_from: str = "2023-05-01", landed_before: str = "2023-06-01") -> DataFrame:
    """Load everything, then withdraw the files that landed in a span of time; the sales left."""
    out, feed = scratch_path(spark, "warehouse"), _feed(spark, d)
    etl.sales_etl(spark, feed, read_table(spark, d, "region_master"), out, P)
    faulty = read_table(spark, d, "feed_files").filter((F.col("landed_at") >= landed_from) & (F.col("landed_at") < landed_before))
    batches = [r.batch_id for r in faulty.select("batch_id").distinct().collect()]
    return withdraw.sales_with_attributes(withdraw.withdraw_files(spark, feed, batches, out, P))


def forecast_run(spark: SparkSession, d: str) -> DataFrame:
    out = scratch_path(spark, "forecast_run")
    result = etl.sales_etl(spark, _feed(spark, d), read_table(spark, d, "region_master"), f"{out}/warehouse", P)
    return forecasting.forecast_run(spark, result.warehouse, f"{out}/forecast", P)


def full_run(spark: SparkSession, d: str) -> DataFrame:
    out = scratch_path(spark, "full_run")
    return full.full_run(spark, _feed(spark, d), read_table(spark, d, "region_master"), out, P).checks


def incremental_load(spark: SparkSession, d: str) -> DataFrame:
    root = scratch_path(spark, "incremental")
    return incremental.incremental_load(spark, _feed(spark, d), read_table(spark, d, "feed_files"),
                                        read_table(spark, d, "region_master"), root, P)


__all__ = [n for n, v in dict(globals()).items()
           if callable(v) and not n.startswith("_") and getattr(v, "__module__", "") == __name__]
