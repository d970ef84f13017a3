"""The tables behind each dashboard sheet: headline cards, shares, trends, margins,
cross-tabs and the evaluation of saved filter selections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.config import EXPECTED_CATEGORIES, MONTH_COLUMNS
from salesmart.functions import calendar_columns, ratio
from salesmart.session import broadcast_if_small

MONEY = "decimal(28,2)"
PROFIT = "decimal(31,4)"


def kpi_cards(tx: DataFrame) -> DataFrame:
    """Revenue, profit, margin, revenue per transaction, customers and units; unrounded."""
    return tx.agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.sum("profit").cast(PROFIT).alias("profit"),
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("bigint").alias("units"),
    ).select("revenue", "profit", (ratio(F.col("profit"), F.col("revenue")) * 100).alias("margin_pct"),
             ratio(F.col("revenue"), F.col("_n")).alias("revenue_per_transaction"),
             "unique_customers", "units")


def customer_share(tx: DataFrame) -> DataFrame:
    """Each region's distinct customers over one global distinct count (not the sum)."""
    pairs = tx.select("region", "customer_id").distinct()
    per_region = pairs.groupBy("region").agg(F.count("customer_id").alias("customers"))
    total = pairs.agg(F.countDistinct("customer_id").alias("_all"))
    return per_region.crossJoin(F.broadcast(total)).select(
        "region", "customers", (ratio(F.col("customers"), F.col("_all")) * 100).alias("share_pct"))


def _share(df: DataFrame, key: str, value: str, out_value: str, out_share: str) -> DataFrame:
    """Sum ``value`` per ``key`` and its share of the grand total (window over the keys)."""
    g = df.groupBy(key).agg(F.sum(value).alias(out_value))
    total = F.sum(out_value).over(W.partitionBy())
    return g.select(key, out_value, (ratio(F.col(out_value), total) * 100).alias(out_share))


def category_order_share(category_perf: DataFrame) -> DataFrame:
    return _share(category_perf, "category", "orders", "orders", "order_share_pct").select(
        "category", F.col("orders").cast("bigint"), "order_share_pct")


def age_group_order_share(demographics: DataFrame) -> DataFrame:
    return _share(demographics, "age_group", "total_orders", "orders", "order_share_pct").select(
        "age_group", F.col("orders").cast("bigint"), "order_share_pct")


def spend_by_gender(demographics: DataFrame) -> DataFrame:
    s = _share(demographics, "gender", "total_spent", "total_spent", "spend_share_pct")
    return s.select("gender", F.col("total_spent").cast("decimal(38,2)"), "spend_share_pct")


def spend_by_age_group(demographics: DataFrame) -> DataFrame:
    return (demographics.groupBy("age_group")
            .agg(F.sum("total_spent").cast("decimal(38,2)").alias("total_spent"),
                 F.countDistinct("customer_id").alias("customers")))


def revenue_profit_trend(tx: DataFrame) -> DataFrame:
    """Revenue and profit per month (first day) and category."""
    return (tx.groupBy(F.trunc("date", "month").alias("month"), "product_category")
            .agg(F.sum("total_amount").cast(MONEY).alias("revenue"),
                 F.sum("profit").cast(PROFIT).alias("profit")))


def category_margin(tx: DataFrame) -> DataFrame:
    return (tx.groupBy("product_category")
            .agg(F.sum("total_amount").cast(MONEY).alias("revenue"),
                 F.sum("profit").cast(PROFIT).alias("profit"))
            .select("product_category", "revenue", "profit",
                    (ratio(F.col("profit"), F.col("revenue")) * 100).alias("margin_pct")))


def _month_pivot(df: DataFrame, key: str, value: str, cast: str) -> DataFrame:
    """One row per ``key``, one column per calendar month, from ``(key, month, value)``."""
    p = df.groupBy(key).pivot("month", list(range(1, 13))).agg(F.sum(value))
    return p.select(key, *[F.col(str(m)).cast(cast).alias(name)
                           for m, name in enumerate(MONTH_COLUMNS, start=1)])


def category_month_matrix(heatmap: DataFrame) -> DataFrame:
    """Revenue per category and calendar month, all years pooled."""
    return _month_pivot(heatmap, "category", "revenue", "decimal(38,2)")


def region_month_matrix(region_index: DataFrame, classes: tuple[str, ...] = ()) -> DataFrame:
    """One year's revenue per region and month, optionally only months of some classes."""
    kept = region_index.filter(F.col("trend").isin(list(classes))) if classes else region_index
    return _month_pivot(kept.withColumn("revenue", F.col("revenue").cast("double")),
                        "region_name", "revenue", "double")


def region_category_matrix(region_category: DataFrame,
                           categories: tuple[str, ...] = EXPECTED_CATEGORIES) -> DataFrame:
    """Revenue per known region (rows) and expected category (columns). ``other`` holds all
    other categories and sales without one, so a row adds up to the region's revenue."""
    listed = F.coalesce(F.col("category").isin(*categories), F.lit(False))
    amount = lambda test: F.sum(F.when(test, F.col("revenue"))).cast("decimal(38,2)")
    return region_category.groupBy("region_name").agg(
        *[amount(F.col("category") == c).alias(c) for c in categories], amount(~listed).alias("other"))


def region_totals(region_perf: DataFrame) -> DataFrame:
    return (region_perf.groupBy("region_name")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                 F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("profit").cast("decimal(38,4)").alias("profit")))


# Fields a saved view may filter on.
VIEW_FIELDS = ("year", "quarter", "month", "month_name", "year_month", "region", "category",
               "gender", "age_group")
# The columns of a transaction that evaluating the views takes.
VIEW_COLUMNS = ("date", "region", "product_category", "gender", "age_group", "customer_id", "total_amount", "profit")


def view_field_values():
    """The text each view field takes from a transaction row."""
    return {
        "year": F.col("year").cast("string"),
        "quarter": F.col("quarter").cast("string"),
        "month": F.col("month").cast("string"),
        "month_name": F.col("month_name"),
        "year_month": F.date_format("date", "yyyy-MM"),
        "region": F.col("region"),
        "category": F.col("product_category"),
        "gender": F.col("gender"),
        "age_group": F.col("age_group"),
    }


def dashboard_slice(tx: DataFrame, views: DataFrame) -> DataFrame:
    """Headline measures of every saved view over the transactions it selects.

    A transaction belongs to a view when, for every field the view names, its value
    is one of the view's values for that field. Transactions are reduced to cells of a month,
    region, category, gender and age band, on which all fields rest. The few cells are matched
    against the views, which gives each cell its set of views. A customer's sets are united first
    and spread out over the views once, so rows never multiply by cells and views together.
    """
    keys = ["_month", "region", "product_category", "gender", "age_group"]
    keyed = tx.select(F.trunc("date", "month").alias("_month"), *keys[1:], "customer_id", "total_amount", "profit")
    calendar = calendar_columns(F.col("_month"))
    cells = keyed.groupBy(*keys).agg(
        F.sum("total_amount").alias("revenue"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("orders")
    ).withColumns({c: calendar[c] for c in ("year", "quarter", "month", "month_name")}).withColumn("date", F.col("_month"))
    named = lambda k: F.coalesce(F.bool_or(F.col("field") == k), F.lit(False))
    wanted = views.groupBy("view_id").agg(
        *[named(k).alias(f"names_{k}") for k in VIEW_FIELDS],
        *[F.collect_set(F.when(F.col("field") == k, F.col("value"))).alias(f"of_{k}") for k in VIEW_FIELDS],
        F.count_if(~F.col("field").isin(*VIEW_FIELDS)).alias("unknown"), F.count("field").alias("named"))
    chosen = (F.col("unknown") == 0) & (F.col("named") > 0)
    for k, value in view_field_values().items():
        chosen = chosen & (~F.col(f"names_{k}") | F.array_contains(f"of_{k}", value))
    matched = cells.join(F.broadcast(wanted), chosen)
    measures = matched.groupBy("view_id").agg(*[F.sum(c).alias(c) for c in ("revenue", "profit", "orders")])
    sets = broadcast_if_small(matched.groupBy(*keys).agg(F.sort_array(F.collect_set("view_id")).alias("views")))
    same_cell = F.lit(True)
    for k in keys:
        same_cell = same_cell & keyed[k].eqNullSafe(sets[k])
    customers = (keyed.join(sets, same_cell).filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id").agg(F.collect_set("views").alias("views"))
                 .select(F.explode(F.array_distinct(F.flatten("views"))).alias("view_id"))
                 .groupBy("view_id").agg(F.count(F.lit(1)).alias("unique_customers")))
    return (views.select("view_id").distinct().join(measures, "view_id", "left").join(customers, "view_id", "left")
            .select("view_id",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
                    F.coalesce("profit", F.lit(0)).cast(PROFIT).alias("profit"),
                    F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers")))


def price_distribution(tx: DataFrame) -> DataFrame:
    """Transactions and units per category and unit price."""
    return (tx.groupBy("product_category", "price_per_unit")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("units")))


