"""Take landed files back out of a stored warehouse.

The load keeps what cleaning made of every transaction. That table is never changed here:
the transactions with a line in any withdrawn file are judged again from their lines in other
files, and these corrections replace them wherever the table is read. So the result depends only
on which files are withdrawn, not on their order, and a run that stopped can be started again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.operators import cleaning, dimensions, features, rollups
from salesmart.plans.warehouse import FACT_MONTH, Warehouse, replace_months
from salesmart.session import broadcast_if_small, scratch_path
from salesmart.sources.sinks import write_table
from salesmart.sources.tables import read_if_there

ROLLUPS = {"agg_monthly_kpis": rollups.monthly_kpis, "agg_category_performance": rollups.category_performance,
           "agg_region_performance": rollups.region_performance}


def withdrawn_files(spark: SparkSession, path: str) -> set[int]:
    """The files recorded as withdrawn from the warehouse at ``path``."""
    return {r.batch_id for r in read_if_there(spark, f"{path}/withdrawn/files", "batch_id bigint").collect()}


def _replace(df: DataFrame, path: str) -> None:
    """Overwrite a small table that ``df`` itself reads, by way of a copy."""
    copy = f"{scratch_path(df.sparkSession, 'replacement')}/table"
    write_table(df, copy)
    write_table(df.sparkSession.read.schema(df.schema).parquet(copy), path)


def _correct(spark: SparkSession, feed: DataFrame, files: set[int], path: str, params: Params) -> tuple[DataFrame, DataFrame]:
    """Judge the touched transactions again. Returns what now holds of every transaction, and what
    held of the touched ones before."""
    gone = F.col("batch_id").isin(sorted(files))
    write_table(feed.filter(gone).select(F.col("transaction_id").alias("touched_id")).distinct(), f"{path}/withdrawn/transactions")
    touched = broadcast_if_small(spark.read.parquet(f"{path}/withdrawn/transactions"))
    same = F.col("transaction_id").eqNullSafe(F.col("touched_id"))
    again = cleaning.judged_transactions(feed.filter(~gone).join(touched, same, "left_semi"), params)
    write_table(again, f"{path}/withdrawn/corrections")
    again = spark.read.schema(again.schema).parquet(f"{path}/withdrawn/corrections")
    loaded = spark.read.schema(again.schema).parquet(f"{path}/transactions")
    return loaded.join(touched, same, "left_anti").unionByName(again), loaded.join(touched, same, "left_semi").unionByName(again)


def _products(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The products still sold under their ids, and new ones numbered after the highest."""
    now, old = dimensions.product_dimension(rows).alias("n"), stored.alias("o")
    same = F.col("n.category").eqNullSafe(F.col("o.category")) & (F.col("n.price_per_unit") == F.col("o.price_per_unit"))
    stay = now.join(old, same, "left_semi").join(old, same).select("o.*")
    highest = stored.agg(F.coalesce(F.max("product_id"), F.lit(0)).alias("highest"))
    fresh = now.join(old, same, "left_anti").withColumn("rank", F.row_number().over(W.orderBy("product_id"))).crossJoin(highest)
    return stay.unionByName(fresh.select((F.col("highest") + F.col("rank")).alias("product_id"), "category", "price_per_unit"))


def withdraw_files(spark: SparkSession, feed: DataFrame, batch_ids: Iterable[int], path: str, params: Params = DEFAULT) -> Warehouse:
    """Withdraw the files ``batch_ids`` from the warehouse that the load stored under ``path``.

    Afterwards every table is as if those files, and the ones withdrawn before, had never landed;
    only product ids may differ, since products that stay keep theirs. Sales that a withdrawn copy
    had blocked appear. Of the feed, only transactions with a line in a withdrawn file are
    judged again, and of the fact, the enriched lines and the rollups only the months these
    fall into are written. The CSV copy of the cleaned feed stays as it was exported.

    The files are recorded once all tables are right; withdrawing one again changes nothing.
    After a new load, the next withdrawal takes out the recorded files again."""
    files = withdrawn_files(spark, path) | set(batch_ids)
    if not files:
        return Warehouse.read(spark, path)
    judged, changed = _correct(spark, feed, files, path, params)
    write_table(cleaning.audit_of(judged), f"{path}/clean_audit")
    rows = judged.where("step = 'kept'").drop("step", "lines", "dated_lines")
    month = F.date_format("date", "yyyy-MM")
    months = sorted(r.month for r in changed.where("step = 'kept'").select(month.alias("month")).distinct().collect())

    write_table(dimensions.date_dimension(rows), f"{path}/dim_date")
    write_table(dimensions.customer_dimension(features.enrich(rows, params)), f"{path}/dim_customers")
    _replace(_products(rows, spark.read.parquet(f"{path}/dim_products")), f"{path}/dim_products")

    touched = rows.filter(month.isin(months))
    dim_products, dim_region = (broadcast_if_small(spark.read.parquet(f"{path}/{t}")) for t in ("dim_products", "dim_region"))
    replace_months(dimensions.fact_sales(touched, dim_products, dim_region, params), "date_key", months, f"{path}/fact_sales")
    replace_months(features.enrich(touched, params).select(*features.ENRICHED_COLUMNS), "date", months, f"{path}/enriched")
    enriched = spark.read.parquet(f"{path}/enriched").filter(F.col(FACT_MONTH).isin(months)).drop(FACT_MONTH)
    for name, rollup in ROLLUPS.items():
        others = spark.read.parquet(f"{path}/{name}").filter(~F.col("year_month").isin(months))
        _replace(others.unionByName(rollup(enriched)), f"{path}/{name}")
    _replace(spark.createDataFrame([(b,) for b in sorted(files)], "batch_id bigint"), f"{path}/withdrawn/files")
    return Warehouse.read(spark, path)


def sales_with_attributes(warehouse: Warehouse) -> DataFrame:
    """The fact with each sale's category and its customer's gender, age and age band."""
    fact = warehouse.fact_sales.join(warehouse.dim_products.select("product_id", "category"), "product_id", "left")
    known = warehouse.dim_customers.filter(F.col("customer_id").isNotNull())
    return fact.join(known, "customer_id", "left").select(
        "transaction_id", "date_key", "customer_id", "gender", "age", "age_group", "product_id", "category", "region_id",
        "quantity", "price_per_unit", "total_amount", "profit")
