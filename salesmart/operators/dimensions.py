"""The star schema: region, date, customer and product dimensions, the fact table
and the flat transaction extract that joins them back together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.functions import calendar_columns
from salesmart.operators.features import profit_of

DIM_DATE_COLUMNS = ("date_key", "year", "quarter", "month", "month_name", "week",
                    "day_of_week", "day_name", "is_weekend")
FACT_COLUMNS = ("transaction_id", "date_key", "customer_id", "product_id", "region_id",
                "quantity", "price_per_unit", "total_amount", "profit")
SALES_TRANSACTION_COLUMNS = (
    "transaction_id", "date", "year", "quarter", "month", "month_name", "week", "day_name",
    "is_weekend", "customer_id", "gender", "age", "age_group", "product_category", "region",
    "quantity", "price_per_unit", "total_amount", "profit", "profit_margin_pct",
)


def region_dimension(master: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Apply region master rows in ``seq`` order, each replacing every earlier row that
    shares its id or its name.

    A row survives exactly when no later row shares its id or its name, so the
    result is two anti-joins rather than a replay: it does not depend on how many
    maintenance rows there are or how they are partitioned.
    """
    m = master.select("seq", "region_id", "region_name", "state", "country")
    later = master.select(F.col("seq").alias("_seq"), F.col("region_id").alias("_id"),
                          F.col("region_name").alias("_name"))
    by_id = m.join(later, (m.region_id == later._id) & (later._seq > m.seq), "left_anti")
    by_name = by_id.join(later, (by_id.region_name == later._name) & (later._seq > by_id.seq),
                         "left_anti")
    return by_name.select(
        F.col("region_id").cast("int"), "region_name", "state",
        F.coalesce("country", F.lit(params.default_country)).alias("country"),
    )


def date_dimension(clean: DataFrame) -> DataFrame:
    """One row per date with at least one clean sale (not a full calendar)."""
    dates = clean.select(F.col("date").alias("date_key")).distinct()
    cal = calendar_columns(F.col("date_key"))
    return dates.select(*[cal[c].alias(c) for c in DIM_DATE_COLUMNS])


def customer_dimension(rows: DataFrame) -> DataFrame:
    """Each customer's gender, age and age band from their first clean row in file order.

    ``rows`` are enriched clean rows with lineage. ``min`` is combined map-side,
    so the walk-in house account that holds a large share of all sales is reduced
    in every partition before the shuffle.
    """
    return (rows.groupBy("customer_id")
            .agg(F.min(F.struct("batch_id", "line_no", "gender", "age", "age_group")).alias("_first"))
            .select("customer_id", "_first.gender", "_first.age", "_first.age_group"))


def number_in_order(df: DataFrame, bucket: str, within: list[str], id_col: str) -> DataFrame:
    """Number rows ``1..n`` in ascending ``(bucket, *within)`` order without a global sort.

    Rows are numbered inside each bucket, and each bucket is offset by the number
    of rows in earlier buckets; only the per-bucket counts (one row per bucket)
    pass through a single ordered window.
    """
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        bucket,
        F.coalesce(F.sum("_n").over(W.orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    local = df.withColumn("_local", F.row_number().over(W.partitionBy(bucket).orderBy(*within)))
    return (local.join(offsets, bucket)
            .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_offset", "_local"))


def product_dimension(rows: DataFrame) -> DataFrame:
    """Distinct (category, unit price) pairs, numbered by their first clean row in file order.

    There is no SKU: a product is a category at a price. A null category is a value.
    """
    firsts = (rows.groupBy("product_category", "price_per_unit")
              .agg(F.min(F.struct("batch_id", "line_no")).alias("_k"))
              .select(F.col("product_category").alias("category"), "price_per_unit",
                      F.col("_k.batch_id").alias("_b"), F.col("_k.line_no").alias("_l")))
    return number_in_order(firsts, "_b", ["_l"], "product_id").select(
        "product_id", "category", "price_per_unit")


def fact_sales(rows: DataFrame, dim_products: DataFrame, dim_region: DataFrame,
               params: Params = DEFAULT) -> DataFrame:
    """One row per clean transaction with its date, customer, product and region keys.

    An unknown or missing region keeps the row with a null ``region_id``. The
    product lookup matches a null category to the null-category product.
    """
    p = dim_products.select(F.col("product_id"), F.col("category").alias("_cat"),
                            F.col("price_per_unit").alias("_price"))
    r = dim_region.select(F.col("region_id"), F.col("region_name").alias("_region"))
    with_product = rows.join(
        p, F.col("product_category").eqNullSafe(F.col("_cat"))
        & (F.col("price_per_unit") == F.col("_price")), "left")
    with_region = with_product.join(r, F.col("region") == F.col("_region"), "left")
    return with_region.select(
        "transaction_id", F.col("date").alias("date_key"), "customer_id", "product_id",
        "region_id", "quantity", "price_per_unit", "total_amount",
        profit_of("total_amount", params).alias("profit"),
    )


def sales_transactions(fact: DataFrame, dim_date: DataFrame, dim_customers: DataFrame,
                       dim_products: DataFrame, dim_region: DataFrame,
                       params: Params = DEFAULT) -> DataFrame:
    """Every fact row whose four keys all resolve, with calendar, first-seen demographic,
    category and region columns.

    The customer join is the one that grows with the data and is skewed (walk-in
    sales); it is left to the sort-merge join with adaptive skew splitting.
    """
    d = dim_date.select("date_key", "year", "quarter", "month", "month_name", "week",
                        "day_name", "is_weekend")
    c = dim_customers.select("customer_id", "gender", "age", "age_group")
    p = dim_products.select("product_id", F.col("category").alias("product_category"))
    r = dim_region.select("region_id", F.col("region_name").alias("region"))
    joined = fact.join(d, "date_key").join(c, "customer_id").join(p, "product_id").join(r, "region_id")
    return joined.select(
        "transaction_id", F.col("date_key").alias("date"), "year", "quarter", "month",
        "month_name", "week", "day_name", "is_weekend", "customer_id", "gender", "age",
        "age_group", "product_category", "region", "quantity", "price_per_unit",
        "total_amount", "profit", F.lit(params.margin_pct).cast("double").alias("profit_margin_pct"),
    )
