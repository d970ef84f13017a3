"""End-to-end run: load the warehouse, compute the KPIs, forecast, publish the
extracts, then run every data-quality check. The run fails when any check fails;
the check results are always written as a table first.

Run from the command line::

    python -m salesmart.plans.full_run --data DIR --out DIR
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.config import DEFAULT, Params
from salesmart.operators import kpis, quality, stats
from salesmart.plans.etl import sales_etl
from salesmart.plans.extracts import build_extracts, check_extracts, extract_bundle, extract_columns
from salesmart.plans.forecasting import FORECAST_SCHEMA, forecast_run, read_forecasts
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.csv import read_feed_csv
from salesmart.sources.sinks import write_table
from salesmart.sources.tables import read_table


@dataclass
class RunResult:
    checks: DataFrame
    ok: bool
    path: str


def kpi_tables(wh: Warehouse, params: Params = DEFAULT) -> dict[str, DataFrame]:
    f, d, c, p, r = wh.fact_sales, wh.dim_date, wh.dim_customers, wh.dim_products, wh.dim_region
    return {
        "revenue_summary": kpis.revenue_summary(f),
        "monthly_growth": kpis.monthly_growth(wh.agg_monthly_kpis),
        "category_revenue": kpis.category_revenue(f, p),
        "region_revenue": kpis.region_revenue(f, r),
        "region_category": kpis.region_category(f, r, p),
        "region_monthly": kpis.region_monthly(f, r, d),
        "gender_revenue": kpis.gender_revenue(f, c),
        "age_group_revenue": kpis.age_group_revenue(f, c),
        "month_of_year_revenue": kpis.month_of_year_revenue(f, d),
        "repeat_buyers": kpis.repeat_buyers(f),
        "trend_by_region": stats.trend_by_region(f, r, d, params),
        "seasonal_index": stats.seasonal_index(f, d, params),
        "region_comparison": stats.region_comparison(f, r, d, params),
    }


def all_checks(feed: DataFrame, clean: DataFrame, wh: Warehouse, forecasts: DataFrame | None,
               region_index: DataFrame, extract_checks: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every check; without ``forecasts`` those of the forecast models see no rows and fail."""
    t = wh.tables()
    if forecasts is None:
        forecasts = feed.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    parts = [
        quality.check_unique(t),
        quality.check_not_null(wh.fact_sales),
        quality.check_ranges(wh.fact_sales, wh.dim_customers, wh.dim_products, params),
        quality.check_row_counts(feed, clean, t),
        quality.check_foreign_keys(t),
        quality.check_value_sets(wh.dim_products, wh.agg_region_performance, wh.dim_region,
                                 forecasts, wh.dim_customers, params),
        quality.check_reconciliation(t),
        quality.check_metric_bounds(wh.fact_sales, params),
        quality.check_period_coverage(wh.agg_monthly_kpis, params),
        quality.check_model_outputs(forecasts, region_index, params),
        extract_checks,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_run(spark: SparkSession, feed: DataFrame, region_master: DataFrame, out: str,
             params: Params = DEFAULT, refit: bool = True) -> RunResult:
    """Run everything under ``out``. Without ``refit`` the forecasts that an earlier run saved
    there are published again; if there are none, their extract is left out."""
    etl = sales_etl(spark, feed, region_master, f"{out}/warehouse", params)
    wh = etl.warehouse
    for name, df in kpi_tables(wh, params).items():
        write_table(df, f"{out}/kpis/{name}")
    forecasts = forecast_run(spark, wh, f"{out}/forecast", params) if refit else read_forecasts(spark, f"{out}/forecast/forecasts")
    extracts = build_extracts(wh, forecasts, params)
    manifest = extract_bundle(spark, extracts, f"{out}/extracts")
    extract_checks = check_extracts(spark, manifest, f"{out}/extracts", extract_columns(extracts))
    region_index = stats.region_seasonal_index(wh.fact_sales, wh.dim_date, wh.dim_region, params)
    checks = all_checks(feed, etl.clean_rows, wh, forecasts, region_index, extract_checks, params)
    write_table(checks.coalesce(1), f"{out}/checks")
    back = spark.read.parquet(f"{out}/checks")
    ok = back.filter(~back.passed | back.passed.isNull()).limit(1).count() == 0
    return RunResult(checks=back, ok=ok, path=out)


def main(argv: list[str] | None = None) -> int:
    from salesmart.session import build_session
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--data", required=True, help="folder holding pos_feed.parquet and region_master.parquet")
    ap.add_argument("--csv", help="folder of till exports (name_<number>.csv) to load instead of pos_feed.parquet")
    ap.add_argument("--out", required=True, help="folder for the warehouse, extracts and checks")
    ap.add_argument("--keep-forecasts", action="store_true", help="publish the forecasts saved by an earlier run instead of fitting new ones")
    ap.add_argument("--master", default="local[*]")
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    result = full_run(spark, read_feed_csv(spark, args.csv) if args.csv else read_table(spark, args.data, "pos_feed"),
                      read_table(spark, args.data, "region_master"), args.out, refit=not args.keep_forecasts)
    result.checks.orderBy("check", "table_name").show(100, truncate=False)
    return 0 if result.ok else 1


if __name__ == "__main__":
    sys.exit(main())
