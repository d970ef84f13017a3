"""What tills charged against what quantity and unit price come to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.operators import cleaning


def till_discounts(feed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Discounts and surcharges by month, region and category over the clean sales.

    A discount is what the total that the till supplied lacks of the recomputed one, and a
    surcharge what it has more, so ``revenue = charged + discount - surcharge``."""
    kept = cleaning.kept_lines(feed, params).withColumn("_charged", F.col("total_amount"))
    rows = cleaning.standardize_text(cleaning.recompute_total(kept))
    lacks = F.col("total_amount") - F.col("_charged")
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    return rows.groupBy(F.date_format("date", "yyyy-MM").alias("year_month"), "region", "product_category").agg(
        F.count(F.lit(1)).alias("orders"), amount("total_amount").alias("revenue"), amount("_charged").alias("charged"),
        F.count_if(lacks > 0).alias("discounted_orders"), amount(F.when(lacks > 0, lacks)).alias("discount"),
        F.count_if(lacks < 0).alias("surcharged_orders"), amount(F.when(lacks < 0, -lacks)).alias("surcharge"))
