"""Monthly summaries that can be merged, so that any period is answered without the sales.

Revenue and orders add up. Customers and order values do not, so each month keeps a sketch
of both: a HyperLogLog sketch counts a customer of several months once, and a KLL sketch
gives the values at any rank of the merged months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER_BITS = 14  # 2**14 registers: about 0.8 % standard error, 16 KB a month and region
VALUE_SIZE = 1600  # ranks off by less than 0.2 %


def monthly_summaries(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """One row per month and region with sales; ``region_name`` is null for unknown regions.

    Rows of new sales can be appended: summaries of one month merge like those of several."""
    value = F.col("total_amount").cast("double")
    months = fact.groupBy(F.date_format("date_key", "yyyy-MM").alias("year_month"), "region_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"),
        F.hll_sketch_agg("customer_id", F.lit(CUSTOMER_BITS)).alias("customers"),
        F.kll_sketch_agg_double(value, F.lit(VALUE_SIZE)).alias("order_values"))
    return months.join(dim_region.select("region_id", "region_name"), "region_id", "left").drop("region_id")


def all_periods(summaries: DataFrame) -> DataFrame:
    """Every ``from_month, to_month`` between two months with sales."""
    months = summaries.select("year_month").distinct()
    return months.select(F.col("year_month").alias("from_month")).join(
        months.select(F.col("year_month").alias("to_month")), F.col("from_month") <= F.col("to_month"))


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("order_values").alias("order_values"))


def period_kpis(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Orders, revenue, distinct customers and median order value of each of ``periods(from_month,
    to_month)``, both months included: over all sales, where ``region_name`` is null, and for each
    known region. ``summaries`` are those of :func:`monthly_summaries`."""
    within = F.col("year_month").between(F.col("from_month"), F.col("to_month"))
    company = _merged(summaries, "year_month").withColumn("region_name", F.lit(None).cast("string"))
    months = summaries.where("region_name is not null").unionByName(company)
    return _merged(periods.join(F.broadcast(months), within), "from_month", "to_month", "region_name").select(
        "from_month", "to_month", "region_name", "orders", "revenue", F.hll_sketch_estimate("customers").alias("approx_customers"),
        F.kll_sketch_get_quantile_double("order_values", F.lit(0.5)).alias("approx_median"))
