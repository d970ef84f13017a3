"""The three monthly rollups, over the enriched feed (not the joined star), so sales
in regions missing from the region dimension still count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import ratio


def revenue(col: str = "total_amount"):
    return F.sum(col).cast("decimal(28,2)")


def profit_sum(col: str = "profit"):
    return F.sum(col).cast("decimal(31,4)")


def monthly_kpis(enriched: DataFrame) -> DataFrame:
    """Per month: revenue, orders, mean order value, distinct customers, units, profit."""
    return (enriched.groupBy("year_month")
            .agg(revenue().alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.countDistinct("customer_id").alias("unique_customers"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 profit_sum().alias("total_profit"))
            .select("year_month", "total_revenue", "total_orders",
                    ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
                    "unique_customers", "total_quantity", "total_profit"))


def category_performance(enriched: DataFrame) -> DataFrame:
    """Per month and category: revenue, orders and the plain mean unit price."""
    return (enriched.filter(F.col("product_category").isNotNull())
            .groupBy("year_month", F.col("product_category").alias("category"))
            .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("orders"),
                 F.sum("price_per_unit").alias("_price_sum"))
            .select("year_month", "category", "revenue", "orders",
                    ratio(F.col("_price_sum"), F.col("orders")).alias("avg_price")))


def region_performance(enriched: DataFrame) -> DataFrame:
    """Per month and region name (known or not): revenue, orders, profit, mean order value."""
    return (enriched.filter(F.col("region").isNotNull())
            .groupBy("year_month", F.col("region").alias("region_name"))
            .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("orders"),
                 profit_sum().alias("profit"))
            .select("year_month", "region_name", "revenue", "orders", "profit",
                    ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value")))
