"""How likely customers are to buy again, learned from what customers like them did before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_BANDS = 64  # four for each doubling of the orders a year, from one in sixteen years
IDLE_BANDS = 8  # one for each doubling of the weeks since the last purchase


def purchase_days(fact: DataFrame) -> DataFrame:
    """Orders of each known customer per day, so that a busy account is as small as any."""
    return fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "date_key").agg(F.count(F.lit(1)).alias("orders"))


def customers_at(days: DataFrame, cutoff: Column, months: int = 3) -> DataFrame:
    """Customers who bought before ``cutoff``: their orders until then, the bands their
    orders a year and the time since the last one fall into, and whether they ``bought`` in the
    ``months`` after. Years count from the first sale of all, so that bands mean the same at any
    cutoff."""
    before, day = F.col("date_key") < cutoff, F.col("date_key")
    seen = days.filter(day < F.add_months(cutoff, months)).groupBy("customer_id").agg(
        F.sum(F.when(before, F.col("orders"))).alias("orders"), F.max(F.when(before, day)).alias("last"), F.max(~before).alias("bought"))
    band = lambda value, count: F.least(F.floor(value), F.lit(count - 1)).cast("int")
    a_year = F.col("orders") * 365 / F.datediff(cutoff, "start")
    return seen.filter("orders is not null").crossJoin(days.agg(F.min("date_key").alias("start"))).select(
        "customer_id", "orders", "bought", band(F.greatest(F.log2(a_year) * 4 + 16, F.lit(0)), ORDER_BANDS).alias("order_band"),
        band(F.log2(F.datediff(cutoff, "last") / 7 + 1), IDLE_BANDS).alias("idle_band"))


def learn_repeat_purchases(days: DataFrame, cutoff: str, months: int = 3, periods: int = 4, prior: int = 20) -> DataFrame:
    """The share of customers who bought again, for each band of orders and of idle time.

    It is learned over the last ``periods`` stretches of ``months`` before ``cutoff``, by default a
    year and so every season once, and from no later sale. A band with few customers leans on
    all those with as many orders, and these on everyone, with the weight of ``prior`` customers.
    The model has a fixed number of rows and a probability for every customer."""
    past = days.filter(F.col("date_key") < F.to_date(F.lit(cutoff)))
    cells = None
    for i in range(1, periods + 1):
        then = customers_at(past, F.add_months(F.to_date(F.lit(cutoff)), -months * i), months).groupBy("order_band", "idle_band").agg(
            F.count(F.lit(1)).alias("customers"), F.count_if("bought").alias("buyers"))
        cells = then if cells is None else cells.unionByName(then)
    count = lambda *keys: cells.groupBy(*keys).agg(F.sum("customers").alias("n"), F.sum("buyers").alias("b"))
    rate = lambda n, b, otherwise: (F.coalesce(b, F.lit(0)) + prior * otherwise) / (F.coalesce(n, F.lit(0)) + prior)
    spark = days.sparkSession
    bands = spark.range(ORDER_BANDS).select(F.col("id").cast("int").alias("order_band"))
    by_orders = bands.join(count("order_band"), "order_band", "left").crossJoin(
        count().select(((F.coalesce("b", F.lit(0)) + 1) / (F.coalesce("n", F.lit(0)) + 2)).alias("all"))).select(
        "order_band", rate(F.col("n"), F.col("b"), F.col("all")).alias("of_orders"))
    grid = by_orders.select("*", F.explode(F.sequence(F.lit(0), F.lit(IDLE_BANDS - 1))).alias("idle_band"))
    return grid.join(count("order_band", "idle_band"), ["order_band", "idle_band"], "left").select(
        "order_band", "idle_band", F.coalesce("n", F.lit(0)).alias("customers"), rate(F.col("n"), F.col("b"), F.col("of_orders")).alias("probability"))


def score_customers(days: DataFrame, model: DataFrame, cutoff: str, months: int = 3) -> DataFrame:
    """How likely each customer is to buy in the ``months`` from ``cutoff`` on, by a stored model,
    and whether they did as far as sales are known."""
    now = customers_at(days, F.to_date(F.lit(cutoff)), months)
    return now.join(F.broadcast(model), ["order_band", "idle_band"]).select(
        "customer_id", "orders", "bought", F.col("probability").alias("score"))
