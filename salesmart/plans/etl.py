"""The warehouse load: read the landed feed, clean and enrich it, save the cleaned
feed as CSV, and write the star schema and its monthly rollups.

The feed is read once: every transaction is written with what cleaning made of it, and
the tables and the audit are derived from that copy, which also cuts the lineage. A rerun over the same input overwrites every table with the same
rows: product numbering follows file order, not task order.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.operators import cleaning, dimensions, features, rollups
from salesmart.plans.warehouse import ALIKE, FACT_MONTH, Warehouse, by_month, write_fact
from salesmart.schemas import FEED_COLUMNS
from salesmart.session import broadcast_if_small
from salesmart.sources.sinks import write_csv, write_table

log = logging.getLogger(__name__)


@dataclass
class EtlResult:
    warehouse: Warehouse
    clean_rows: DataFrame
    audit: DataFrame
    path: str


def write_enriched_csv(enriched_rows: DataFrame, path: str) -> None:
    """The 23-column cleaned feed as a headed CSV folder, followed by the other columns of the
    exports if they were read; one whose name is taken gets ``till_`` before it. As plain text this
    copy would be larger than the whole warehouse, so its files are compressed with gzip."""
    own = features.ENRICHED_COLUMNS
    further = enriched_rows.select("further.*").columns if cleaning.further_columns(enriched_rows) else []
    write_csv(enriched_rows.select(*own, *[
        F.col(f"further.`{n}`").alias(f"till_{n}" if n in own else n) for n in further]), path, compression="gzip")


def load_clean_rows(spark: SparkSession, feed: DataFrame, out: str, params: Params = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Read the feed once, save it cleaned and enriched, and return the clean rows and the audit,
    both read back from storage."""
    judged = cleaning.judged_transactions(feed, params)
    # Like rows side by side compress better, here and in all that is derived from this copy.
    write_table(judged.sortWithinPartitions("step", *ALIKE), f"{out}/transactions", ["step"])
    judged = spark.read.schema(judged.schema).parquet(f"{out}/transactions")
    rows = judged.where("step = 'kept'").drop("step", "lines", "dated_lines")
    enriched_rows = features.enrich(rows, params)
    # The ten columns go over the network; those derived from them are added where the rows arrive.
    months = features.enrich(by_month(rows.select(*FEED_COLUMNS), "date"), params)
    write_table(months.select(*features.ENRICHED_COLUMNS, FACT_MONTH), f"{out}/enriched", [FACT_MONTH])
    write_enriched_csv(enriched_rows, f"{out}/cleaned_feed_csv")
    write_table(cleaning.audit_of(judged), f"{out}/clean_audit")
    audit = spark.read.parquet(f"{out}/clean_audit")
    counts = audit.first()
    log.info("rows read %s, kept %s, dropped: bad date %s, duplicate %s, not positive %s",
             counts.rows_in, counts.rows_kept, counts.dropped_bad_date,
             counts.dropped_duplicate, counts.dropped_not_positive)
    return rows, audit


def sales_etl(spark: SparkSession, feed: DataFrame, region_master: DataFrame, out: str,
              params: Params = DEFAULT) -> EtlResult:
    """Load the whole warehouse under ``out`` and return it, read back from storage."""
    rows, audit = load_clean_rows(spark, feed, out, params)
    enriched = spark.read.parquet(f"{out}/enriched").drop(FACT_MONTH)

    write_table(dimensions.region_dimension(region_master, params), f"{out}/dim_region")
    write_table(dimensions.date_dimension(rows), f"{out}/dim_date")
    write_table(dimensions.customer_dimension(features.enrich(rows, params)), f"{out}/dim_customers")
    write_table(dimensions.product_dimension(rows), f"{out}/dim_products")
    dim_region = broadcast_if_small(spark.read.parquet(f"{out}/dim_region"))
    dim_products = broadcast_if_small(spark.read.parquet(f"{out}/dim_products"))
    write_fact(dimensions.fact_sales(enriched, dim_products, dim_region, params), f"{out}/fact_sales")

    write_table(rollups.monthly_kpis(enriched), f"{out}/agg_monthly_kpis")
    write_table(rollups.category_performance(enriched), f"{out}/agg_category_performance")
    write_table(rollups.region_performance(enriched), f"{out}/agg_region_performance")
    return EtlResult(warehouse=Warehouse.read(spark, out), clean_rows=rows, audit=audit, path=out)
