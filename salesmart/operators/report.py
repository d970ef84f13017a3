"""Figures the analytical report quotes, defined as queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions import ratio, round_half_up


def basket_stats(fact: DataFrame) -> DataFrame:
    """Transactions, mean and sample standard deviation of units, and the largest basket."""
    return fact.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg(F.col("quantity").cast("double")).alias("avg_units"),
        F.stddev_samp(F.col("quantity").cast("double")).alias("std_units"),
        F.max("quantity").cast("int").alias("max_units"))


def month_of_year_change(month_of_year: DataFrame) -> DataFrame:
    """Change of pooled calendar-month revenue on the previous month present, with the
    peak and trough months marked (windows over at most twelve rows)."""
    w = W.orderBy("month")
    prev = F.lag("revenue").over(w)
    all_rows = W.partitionBy()
    return month_of_year.select(
        "month", "month_name", "revenue",
        round_half_up(ratio(F.col("revenue") - prev, prev) * 100).alias("change_pct"),
        (F.col("revenue") == F.max("revenue").over(all_rows)).alias("is_peak"),
        (F.col("revenue") == F.min("revenue").over(all_rows)).alias("is_trough"))


def customer_age_profile(dim_customers: DataFrame) -> DataFrame:
    """Customer count and mean, youngest and oldest age: ``All`` and one row per gender."""
    aggs = [F.count(F.lit(1)).alias("customers"), F.avg(F.col("age").cast("double")).alias("mean_age"),
            F.min("age").cast("int").alias("min_age"), F.max("age").cast("int").alias("max_age")]
    everyone = dim_customers.agg(*aggs).select(F.lit("All").alias("segment"), "*")
    per_gender = dim_customers.groupBy(F.col("gender").alias("segment")).agg(*aggs)
    return everyone.unionByName(per_gender)
