"""KPI queries over the warehouse.

``revenue`` is the sum of ``total_amount``, ``orders`` the number of fact rows and
``avg_order_value`` revenue / orders as a double. Each query first aggregates the
fact by the dimension key it needs (one row per key), then joins that small result
to the dimension: the join moves keys, not transactions, and a hot key is combined
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions import ratio, round_half_even, round_half_up

MONEY = "decimal(28,2)"
PROFIT = "decimal(31,4)"


def _measures(df: DataFrame, keys: list[str], *extra) -> DataFrame:
    """Revenue, orders and profit per ``keys`` (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("profit").cast(PROFIT).alias("profit"),
        *extra,
    )


def _aov():
    return ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value")


def _fact_total(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("total_amount").alias("_all"))


def revenue_summary(fact: DataFrame) -> DataFrame:
    """Headline KPIs over every fact row."""
    return fact.agg(
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("profit").cast(PROFIT).alias("estimated_profit"),
    ).select("total_revenue", "total_orders",
             ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
             "unique_customers", "total_units_sold", "estimated_profit")


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month growth of the monthly rollup; a missing month joins its neighbours.

    The window is unpartitioned, but it runs over the rollup (one row per month).
    """
    w = W.orderBy("year_month")
    prev = F.lag("total_revenue").over(w)
    growth = ratio(F.col("total_revenue") - F.col("prev_revenue"), F.col("prev_revenue")) * 100
    return (monthly.select("year_month", "total_revenue", "total_orders", "avg_order_value",
                           "unique_customers", prev.alias("prev_revenue"))
            .withColumn("mom_growth_pct", round_half_up(growth)))


def category_revenue(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, orders, mean unit price and share of all fact revenue per category."""
    per_product = fact.groupBy("product_id").agg(
        F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_n"),
        F.sum("price_per_unit").alias("_price"))
    total = per_product.agg(F.sum("_rev").alias("_all"))
    by_cat = (per_product.join(dim_products.select("product_id", "category"), "product_id")
              .groupBy("category")
              .agg(F.sum("_rev").cast(MONEY).alias("revenue"), F.sum("_n").alias("orders"),
                   F.sum("_price").alias("_price")))
    return by_cat.crossJoin(F.broadcast(total)).select(
        "category", "revenue", "orders",
        ratio(F.col("_price"), F.col("orders")).alias("avg_price"),
        round_half_up(ratio(F.col("revenue") * 100, F.col("_all"))).alias("revenue_share_pct"))


def region_revenue(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Per known region: revenue, orders, profit, mean order value, customers and the
    share of all fact revenue (rows without a region count in the denominator)."""
    per_region = _measures(fact, ["region_id"], F.countDistinct("customer_id").alias("unique_customers"))
    total = per_region.agg(F.sum("revenue").alias("_all"))
    named = per_region.join(dim_region.select("region_id", "region_name"), "region_id")
    return named.crossJoin(F.broadcast(total)).select(
        "region_name", "revenue", "orders", "profit", _aov(), "unique_customers",
        round_half_up(ratio(F.col("revenue") * 100, F.col("_all"))).alias("revenue_share_pct"))


def region_category_profit(fact: DataFrame, dim_region: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, orders, profit and mean order value per known region and category."""
    cells = _measures(fact, ["region_id", "product_id"])
    joined = (cells.join(dim_region.select("region_id", "region_name"), "region_id")
              .join(dim_products.select("product_id", "category"), "product_id"))
    return (joined.groupBy("region_name", "category")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").alias("orders"),
                 F.sum("profit").cast(PROFIT).alias("profit"))
            .select("region_name", "category", "revenue", "orders", "profit", _aov()))


def region_category(fact: DataFrame, dim_region: DataFrame, dim_products: DataFrame) -> DataFrame:
    """``region_category_profit`` without profit."""
    return region_category_profit(fact, dim_region, dim_products).drop("profit")


def region_monthly(fact: DataFrame, dim_region: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and orders per known region, year and month."""
    cells = _measures(fact, ["region_id", "date_key"])
    joined = (cells.join(dim_region.select("region_id", "region_name"), "region_id")
              .join(dim_date.select("date_key", "year", "month", "month_name"), "date_key"))
    return (joined.groupBy("region_name", "year", "month", "month_name")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").alias("orders")))


def _per_customer(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_n"))


def gender_revenue(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, orders and transaction-weighted mean first-seen age per first-seen gender."""
    joined = _per_customer(fact).join(dim_customers.select("customer_id", "gender", "age"), "customer_id")
    return (joined.groupBy("gender")
            .agg(F.sum("_rev").cast(MONEY).alias("revenue"), F.sum("_n").alias("orders"),
                 F.sum(F.col("age") * F.col("_n")).alias("_age_sum"),
                 F.sum(F.when(F.col("age").isNotNull(), F.col("_n"))).alias("_age_n"))
            .select("gender", "revenue", "orders", ratio(F.col("_age_sum"), F.col("_age_n")).alias("avg_age")))


def age_group_revenue(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, orders and mean order value per first-seen age band."""
    joined = _per_customer(fact).join(dim_customers.select("customer_id", "age_group"), "customer_id")
    return (joined.groupBy("age_group")
            .agg(F.sum("_rev").cast(MONEY).alias("revenue"), F.sum("_n").alias("orders"))
            .select("age_group", "revenue", "orders", _aov()))


def month_of_year_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and orders per calendar month, all years pooled."""
    per_day = _measures(fact, ["date_key"])
    return (per_day.join(dim_date.select("date_key", "month", "month_name"), "date_key")
            .groupBy("month", "month_name")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").alias("orders")))


def _repeat_stats(per_customer: DataFrame, keys: list[str]) -> DataFrame:
    return (per_customer.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.count_if(F.col("_n") > 1).alias("repeat_buyers"))
            .select(*keys, "total_customers", "repeat_buyers",
                    round_half_even(ratio(F.col("repeat_buyers"), F.col("total_customers")) * 100)
                    .alias("repeat_rate_pct"),
                    (F.col("total_customers") - F.col("repeat_buyers")).alias("one_time_buyers")))


def repeat_buyers(fact: DataFrame) -> DataFrame:
    """Customers with more than one fact row, and the repeat rate; one row."""
    per_customer = (fact.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")))
    stats = per_customer.agg(F.count(F.lit(1)).alias("total_customers"),
                             F.count_if(F.col("_n") > 1).alias("repeat_buyers"))
    return stats.select(
        "total_customers", "repeat_buyers",
        round_half_even(ratio(F.col("repeat_buyers"), F.col("total_customers")) * 100).alias("repeat_rate_pct"),
        (F.col("total_customers") - F.col("repeat_buyers")).alias("one_time_buyers"))


def monthly_repeat_buyers(fact: DataFrame) -> DataFrame:
    """Repeat buyers counted within each sale month."""
    per = (fact.filter(F.col("customer_id").isNotNull())
           .groupBy(F.date_format("date_key", "yyyy-MM").alias("year_month"), "customer_id")
           .agg(F.count(F.lit(1)).alias("_n")))
    return _repeat_stats(per, ["year_month"])


def customer_demographics(fact: DataFrame, dim_customers: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Per customer and known region: first-seen demographics, orders, spend, mean order
    value and last purchase date."""
    per = fact.groupBy("customer_id", "region_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(MONEY).alias("total_spent"),
        F.max("date_key").alias("last_purchase_date"))
    joined = (per.join(dim_customers.select("customer_id", "gender", "age", "age_group"), "customer_id")
              .join(dim_region.select("region_id", F.col("region_name").alias("region")), "region_id"))
    return joined.select(
        "customer_id", "gender", "age", "age_group", "region", "total_orders", "total_spent",
        ratio(F.col("total_spent"), F.col("total_orders")).alias("avg_order_value"),
        "last_purchase_date")


def seasonality_heatmap(fact: DataFrame, dim_date: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue and orders per year, month and category; empty cells have no row."""
    cells = _measures(fact, ["date_key", "product_id"])
    joined = (cells.join(dim_date.select("date_key", "year", "month", "month_name"), "date_key")
              .join(dim_products.select("product_id", "category"), "product_id"))
    return (joined.groupBy("year", "month", "month_name", "category")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").alias("orders")))


def approx_monthly_customers(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative error ``rsd``)."""
    return (enriched.groupBy("year_month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers")))


def order_value_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the transaction total per category.

    ``percentile_approx`` keeps a mergeable sketch per partition; with ``accuracy``
    10000 the rank error is at most 1/10000 of the group.
    """
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("product_category", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
