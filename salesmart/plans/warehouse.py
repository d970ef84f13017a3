"""The warehouse: the enriched feed, four dimensions, the fact and three rollups.

``Warehouse.from_feed`` derives every table lazily from the landed feed;
``Warehouse.write`` stores them as Parquet and ``Warehouse.read`` loads a stored one.
Downstream KPIs, statistics and checks take a ``Warehouse`` either way.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.operators import cleaning, dimensions, features, rollups
from salesmart.schemas import FEED_COLUMNS, LINEAGE_COLUMNS
from salesmart.session import broadcast_if_small, scratch_path
from salesmart.sources.sinks import write_table

FACT_MONTH = "sale_month"
# The order in which stored sales take the least space.
ALIKE = ("date", "product_category", "price_per_unit", "region", "gender")
TABLE_NAMES = ("dim_region", "dim_date", "dim_customers", "dim_products", "fact_sales",
               "agg_monthly_kpis", "agg_category_performance", "agg_region_performance")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back."""
    path = f"{scratch_path(df.sparkSession, name)}/{name}"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def by_month(rows: DataFrame, date: str) -> DataFrame:
    """Rows laid out by sale month; large months are split over several files."""
    return rows.withColumn(FACT_MONTH, F.date_format(date, "yyyy-MM")).hint("rebalance", FACT_MONTH).sortWithinPartitions(
        FACT_MONTH, date, *[c for c in ALIKE if c in rows.columns and c != date])


def write_by_month(rows: DataFrame, date: str, path: str) -> None:
    """Store the fact or the enriched lines, partitioned by the month of their ``date``."""
    write_table(by_month(rows, date), path, [FACT_MONTH])


def write_fact(fact: DataFrame, path: str) -> None:
    """Store a fact derived from enriched lines that :func:`by_month` laid out already. A task finds
    few months in its part of them, so the rows need not be dealt out over the cluster again."""
    laid_out = fact.withColumn(FACT_MONTH, F.date_format("date_key", "yyyy-MM")).sortWithinPartitions(FACT_MONTH, "date_key")
    write_table(laid_out, path, [FACT_MONTH])


def replace_months(rows: DataFrame, date: str, months: list[str], path: str) -> None:
    """Replace ``months`` of a table stored by :func:`write_by_month` and leave the others alone.
    A month for which there are no rows any more is emptied."""
    (by_month(rows, date).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(FACT_MONTH).parquet(path))
    left = {r[0] for r in rows.select(F.date_format(date, "yyyy-MM")).distinct().collect()}
    for month in set(months) - left:
        write_table(rows.limit(0), f"{path}/{FACT_MONTH}={month}")


def warehouse_sql(spark: SparkSession, path: str, statement: str) -> DataFrame:
    """Answer a SELECT over a stored warehouse whose tables go by their names.

    The names live in a session of their own, so they hide no view of the caller's."""
    session = spark.newSession()
    for name in TABLE_NAMES:
        table = session.read.parquet(f"{path}/{name}")
        table.drop(FACT_MONTH).createOrReplaceTempView(name)
    return session.sql(statement)


@dataclass
class Warehouse:
    enriched: DataFrame
    dim_region: DataFrame
    dim_date: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    agg_monthly_kpis: DataFrame
    agg_category_performance: DataFrame
    agg_region_performance: DataFrame

    @classmethod
    def from_feed(cls, feed: DataFrame, region_master: DataFrame, params: Params = DEFAULT,
                  clean: DataFrame | None = None, materialize: bool = False) -> "Warehouse":
        """Derive all tables from the raw feed. ``clean`` may pass in already
        materialised clean rows with lineage, to avoid recomputing them.

        With ``materialize``, the clean rows and the product dimension are
        written once as Parquet under the session's checkpoint folder, so the tables that
        share them (fact, dimensions, rollups) read the stored copy instead of each
        re-running the deduplication shuffle over the feed.
        """
        rows = clean if clean is not None else cleaning.clean_rows(feed, params)
        if materialize:
            rows = _stored(rows, "clean_rows")
        enriched_rows = features.enrich(rows, params)
        enriched = enriched_rows.select(*features.ENRICHED_COLUMNS)
        dim_region = broadcast_if_small(dimensions.region_dimension(region_master, params))
        dim_products = dimensions.product_dimension(rows)
        if materialize:
            dim_products = broadcast_if_small(_stored(dim_products, "dim_products"))
        fact = dimensions.fact_sales(rows, dim_products, dim_region, params)
        return cls(
            enriched=enriched,
            dim_region=dim_region,
            dim_date=dimensions.date_dimension(rows),
            dim_customers=dimensions.customer_dimension(enriched_rows),
            dim_products=dim_products,
            fact_sales=fact,
            agg_monthly_kpis=rollups.monthly_kpis(enriched),
            agg_category_performance=rollups.category_performance(enriched),
            agg_region_performance=rollups.region_performance(enriched),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name != "enriched"}

    def write(self, path: str) -> None:
        """Write the eight warehouse tables under ``path``, replacing earlier ones.
        The fact is partitioned by sale month so month filters prune files."""
        for name, df in self.tables().items():
            write_by_month(df, "date_key", f"{path}/{name}") if name == "fact_sales" else write_table(df, f"{path}/{name}")
        write_by_month(self.enriched, "date", f"{path}/enriched")

    @classmethod
    def read(cls, spark: SparkSession, path: str, enriched: DataFrame | None = None) -> "Warehouse":
        """Open a stored warehouse from its path alone."""
        t = {name: spark.read.parquet(f"{path}/{name}") for name in TABLE_NAMES}
        t["fact_sales"] = t["fact_sales"].drop(FACT_MONTH)
        t["dim_region"] = broadcast_if_small(t["dim_region"])
        return cls(enriched=enriched if enriched is not None else spark.read.parquet(f"{path}/enriched").drop(FACT_MONTH),
                   **t)

    def sales_transactions(self, params: Params = DEFAULT) -> DataFrame:
        return dimensions.sales_transactions(self.fact_sales, self.dim_date, self.dim_customers,
                                             self.dim_products, self.dim_region, params)


__all__ = ["Warehouse", "TABLE_NAMES", "FEED_COLUMNS", "LINEAGE_COLUMNS"]
