"""Customer analyses: retention, segments, cross-selling and dated attributes.

Each first reduces sales to one row per customer and month, date or category, so an
account with a large share of all sales weighs no more than the calendar or catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions import ratio

MONEY = "decimal(28,2)"
MEASURES = ("recency", "frequency", "monetary")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """For customers first seen in each month: how many buy again in every later month, up
    to the last month with sales, and what they spend."""
    month = F.year("date_key") * 12 + F.month("date_key") - 1
    active = (fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", month.alias("month"))
              .agg(F.sum("total_amount").alias("revenue"))
              .withColumn("cohort", F.min("month").over(W.partitionBy("customer_id"))))
    cells = active.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    cohorts = (cells.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("since", F.struct("customers", "revenue")))).alias("seen"),
        F.max(F.col("cohort") + F.col("since")).alias("last"))
        .withColumn("last", F.max("last").over(W.partitionBy())))
    months = cohorts.select("cohort", "seen", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("months_since"))
    cell = F.try_element_at("seen", F.col("months_since"))
    size, customers = F.try_element_at("seen", F.lit(0))["customers"], F.coalesce(cell["customers"], F.lit(0))
    return months.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since", size.alias("cohort_size"), customers.alias("customers"),
        (ratio(customers, size) * 100).alias("retention_pct"),
        F.coalesce(cell["revenue"], F.lit(0)).cast(MONEY).alias("revenue"))


def customer_totals(fact: DataFrame) -> DataFrame:
    """Last purchase, orders and spend of every known customer."""
    return fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("date_key").alias("last_purchase_date"), F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(MONEY).alias("spent"))


def _fifths(customers: DataFrame, value: Column, name: str) -> DataFrame:
    """One row: the four values above which a customer scores 2, 3, 4 and 5.

    Customers are counted per value, and values are summed up within bins of a hundred
    before the bins are, so no task sorts all values."""
    counts = customers.groupBy(value.alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("bin", F.floor(F.col("v") / 100))
    bins = counts.groupBy("bin").agg(F.sum("n").alias("in_bin")).select(
        "bin", (F.sum("in_bin").over(W.orderBy("bin")) - F.col("in_bin")).alias("before"),
        F.sum("in_bin").over(W.partitionBy()).alias("all"))
    up_to = F.col("before") + F.sum("n").over(W.partitionBy("bin").orderBy("v"))
    return counts.join(bins, "bin").withColumn("up_to", up_to).agg(
        F.array(*[F.min(F.when(F.col("up_to") * 5 >= F.col("all") * s, F.col("v"))) for s in range(1, 5)]).alias(name))


def customer_segments(customers: DataFrame) -> DataFrame:
    """Score ``customer_totals`` from 1 to 5 by recency, frequency and spend.

    A score is one plus the whole fifths of all customers who do strictly worse. Give a
    stored table: it is read once per score."""
    values = dict(zip(MEASURES, (F.unix_date("last_purchase_date"), F.col("orders"), F.col("spent"))))
    scored = customers.crossJoin(customers.agg(F.max("last_purchase_date").alias("latest")))
    for name, value in values.items():
        scored = scored.crossJoin(_fifths(customers, value, name))
    score = {name: F.lit(1) + sum((value > F.col(name)[i]).cast("int") for i in range(4)) for name, value in values.items()}
    return scored.select(
        "customer_id", "last_purchase_date", F.datediff("latest", "last_purchase_date").alias("recency_days"), "orders", "spent",
        *[s.alias(f"{name}_score") for name, s in score.items()], F.concat(*[s.cast("string") for s in score.values()]).alias("segment"))


def category_cross_sell(clean: DataFrame) -> DataFrame:
    """How many customers each two categories share, against what chance would give.

    Customers with the same set of categories are counted together before pairs are made."""
    sets = (clean.filter(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull())
            .groupBy("customer_id").agg(F.sort_array(F.collect_set("product_category")).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("categories", "n", F.explode("categories").alias("category"))
             .select("n", "category", F.explode("categories").alias("other_category"))
             .groupBy("category", "other_category").agg(F.sum("n").alias("customers")))
    alone = F.max(F.when(F.col("category") == F.col("other_category"), F.col("customers")))
    share = ratio(F.col("customers"), F.col("category_customers"))
    return (pairs.withColumns({"category_customers": alone.over(W.partitionBy("category")),
                               "other_customers": alone.over(W.partitionBy("other_category"))})
            .filter("category != other_category").crossJoin(sets.agg(F.sum("n").alias("all_customers")))
            .select("category", "other_category", "customers", "category_customers", (share * 100).alias("confidence_pct"),
                    (share / ratio(F.col("other_customers"), F.col("all_customers"))).alias("lift")))


def customer_history(enriched: DataFrame) -> DataFrame:
    """Dated versions of each customer's gender and age band, with the sales in each.

    The last value given on a date counts; a date that gives none keeps the one before.
    ``enriched`` needs the lineage of its lines."""
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("batch_id", "line_no", c)))[c].alias(c)
    days = enriched.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "date").agg(
        latest("gender"), latest("age_group"), F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent"))
    by_date = W.partitionBy("customer_id").orderBy("date")
    days = days.withColumns({c: F.last(c, ignorenulls=True).over(by_date) for c in ("gender", "age_group")})
    same = F.lag("date").over(by_date).isNotNull()
    for c in ("gender", "age_group"):
        same &= F.lag(c).over(by_date).eqNullSafe(F.col(c))
    versions = (days.withColumn("new", (~same).cast("int")).withColumn("version", F.sum("new").over(by_date).cast("int"))
                .groupBy("customer_id", "version", "gender", "age_group")
                .agg(F.min("date").alias("valid_from"), F.sum("orders").alias("orders"), F.sum("spent").cast(MONEY).alias("spent")))
    until = F.date_sub(F.lead("valid_from").over(W.partitionBy("customer_id").orderBy("version")), 1)
    return versions.select("customer_id", "version", "gender", "age_group", "valid_from", until.alias("valid_to"), "orders", "spent")
