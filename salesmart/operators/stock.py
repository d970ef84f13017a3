"""Units of each product that each region will need, from what it sold month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.operators.forecast import forecast_ensemble

PRODUCT = ("region_name", "category", "price_per_unit")


def monthly_units(clean: DataFrame, before: str = DEFAULT.before) -> DataFrame:
    """Units sold per region, product (a category at a price) and month before ``before``. Sales
    without a region or category stay in, since they too show how far the months go."""
    return (clean.groupBy(F.col("region").alias("region_name"), F.col("product_category").alias("category"), "price_per_unit",
                          F.trunc("date", "month").alias("date"))
            .agg(F.sum("quantity").alias("units")).filter(F.date_format("date", "yyyy-MM") < before))


def stock_plan(units: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Expected units and the stock to hold for them, per region, product and coming month.

    Each series runs from the region's first month with the product to the last month of
    ``monthly_units``, with 0 where nothing was sold. The stock is the upper end of the ensemble
    forecast's band, and ``peak`` marks the first month with the highest need. Give a stored
    table: it is read twice. A series is one row of at most one entry per month until it is
    forecast, so a region with very many sales weighs no more than others."""
    series = units.dropna(subset=["region_name", "category"]).groupBy(*PRODUCT).agg(
        F.map_from_entries(F.collect_list(F.struct("date", "units"))).alias("sold"), F.min("date").alias("first"))
    months = series.crossJoin(units.agg(F.max("date").alias("last"))).select(
        *PRODUCT, "sold", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("date"))
    filled = months.select(*PRODUCT, "date", F.coalesce(F.try_element_at("sold", "date"), F.lit(0)).cast("double").alias("total_revenue"))
    no_less_than_none = lambda c: F.when(F.col(c) < 0, 0.0).otherwise(F.col(c))
    made = forecast_ensemble(filled, PRODUCT, params).select(
        *PRODUCT, "year_month", no_less_than_none("predicted_revenue").alias("expected_units"), no_less_than_none("upper_ci").alias("stock_units"))
    one = W.partitionBy(*PRODUCT)
    high = F.when(F.col("expected_units") >= F.max("expected_units").over(one) - 1e-6, F.col("year_month"))
    return made.withColumn("_high", high).select(
        *made.columns, F.coalesce(F.col("_high") == F.min("_high").over(one), F.lit(False)).alias("peak"))
