"""Audits of the landing itself: file headers, file reconciliation, repeated
transactions and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.operators.cleaning import extract_feed, is_positive, recompute_total, typed_columns
from salesmart.schemas import FEED_COLUMNS
from salesmart.session import broadcast_if_small
from salesmart.sources.csv import normalize_name_col


def normalize_headers(feed_files: DataFrame) -> DataFrame:
    """Each landed file's header split on commas, with the column name the jobs use."""
    parts = feed_files.select("batch_id", F.posexplode(F.split("header_line", ",", -1)).alias("_pos", "raw_name"))
    return parts.select("batch_id", (F.col("_pos") + 1).cast("int").alias("position"), "raw_name",
                        normalize_name_col(F.col("raw_name")).alias("column_name"))


def feed_file_audit(feed_files: DataFrame, feed: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """Per landed file: declared against landed lines, distinct lines, lines kept by
    cleaning, and whether it is a resend of an earlier file name."""
    landed = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"),
                                          F.countDistinct("line_no").alias("distinct_lines"))
    kept = clean_rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("kept_rows"))
    first_of_name = F.min("batch_id").over(W.partitionBy("file_name"))
    files = feed_files.select("batch_id", "file_name", "declared_rows",
                              (first_of_name < F.col("batch_id")).alias("is_resend"))
    out = files.join(landed, "batch_id", "left").join(kept, "batch_id", "left")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    return out.select(
        "batch_id", "file_name", "declared_rows", landed_rows.alias("landed_rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
        "is_resend", (F.col("declared_rows") == landed_rows).alias("count_matches"))


def duplicate_transactions(feed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Transaction ids landed more than once: copies, versions, files, first line, and
    whether the transaction survived cleaning (decided in the same aggregate)."""
    typed = typed_columns(params)
    parsed = ("date", "quantity", "price_per_unit", "total_amount")
    # Few ids repeat, so only their lines go through the distinct counts. The ids go to the feed, which
    # would otherwise be sent over the network and sorted as a whole to find them.
    repeated = feed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_lines")).filter(F.col("_lines") > 1)
    joined = feed.join(broadcast_if_small(repeated.select("transaction_id")), "transaction_id", "left_semi").select(*feed.columns, *[typed[c].alias(f"_t_{c}") for c in parsed])
    t = {c: F.col(f"_t_{c}") for c in parsed}
    ok = F.coalesce((t["quantity"] > 0) & (t["price_per_unit"] > 0) & (t["total_amount"] > 0), F.lit(False))
    per_id = joined.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct(*FEED_COLUMNS)).alias("versions"),
        F.countDistinct("batch_id").alias("files"),
        F.min(F.struct("batch_id", "line_no")).alias("_first"),
        F.min(F.when(t["date"].isNotNull(), F.struct("batch_id", "line_no", ok.alias("ok")))).alias("_kept"))
    return per_id.filter(F.col("copies") > 1).select(
        "transaction_id", "copies", "versions", "files",
        F.col("_first.batch_id").alias("first_batch_id"), F.col("_first.line_no").alias("first_line_no"),
        F.coalesce(F.col("_kept.ok"), F.lit(False)).alias("kept"))


def late_arrivals(clean_rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per sale month: kept transactions, those that landed late, their revenue and the
    longest delay. Late means loaded on or after midnight starting day ``lateness + 1``."""
    due = F.date_add("date", params.lateness_days + 1).cast("timestamp_ntz")
    late = F.col("loaded_at") >= due
    delay = F.datediff(F.to_date("loaded_at"), F.col("date"))
    return (clean_rows.groupBy(F.date_format("date", "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"),
                 F.coalesce(F.sum(F.when(late, F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)")
                 .alias("late_revenue"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def kpi_restatements(feed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Each month's revenue and orders as reported at every month end, and their change since
    the month end before.

    A transaction is reduced to the first line of each month in which it landed. Where a
    month brings a line that comes earlier in file order than all before, that line's sale
    is added to the reports from then on and the former one taken out."""
    index = lambda c: F.year(c) * 12 + F.month(c) - 1
    written = lambda c: F.format_string("%04d-%02d", F.floor(F.col(c) / 12), F.col(c) % 12 + 1)
    lines = recompute_total(extract_feed(feed, params).filter(F.col("date").isNotNull()).withColumn("ok", is_positive()))
    landed = lines.groupBy("transaction_id", index("loaded_at").alias("known")).agg(
        F.min(F.struct("batch_id", "line_no", index("date").alias("month"), "ok", "total_amount")).alias("line"))
    by_load = W.partitionBy("transaction_id").orderBy("known")
    decided = landed.withColumn("now", F.min("line").over(by_load)).withColumn("before", F.lag("now").over(by_load)) \
        .filter(~F.col("now").eqNullSafe(F.col("before")))
    entry = lambda line, sign: F.when(F.col(line)["ok"], F.struct(
        F.col(line)["month"].alias("month"), (F.col(line)["total_amount"] * sign).cast("decimal(28,2)").alias("revenue"), F.lit(sign).alias("orders")))
    changes = (decided.select("known", F.explode(F.array(entry("now", 1), entry("before", -1))).alias("e")).filter("e IS NOT NULL")
               .groupBy("e.month", "known").agg(F.sum("e.revenue").alias("revenue"), F.sum("e.orders").alias("orders")))
    last = feed.agg(F.max(index("loaded_at")).alias("last"))
    ends = changes.groupBy("month").agg(F.min("known").alias("first")).crossJoin(last) \
        .select("month", F.explode(F.sequence("first", "last")).alias("known"))
    so_far = W.partitionBy("month").orderBy("known")
    reports = ends.join(changes, ["month", "known"], "left").select(
        "month", "known", F.sum("revenue").over(so_far).cast("decimal(28,2)").alias("total_revenue"), F.sum("orders").over(so_far).alias("total_orders"))
    change = lambda c: F.when(F.lag("total_orders").over(so_far) > 0, F.col(c) - F.lag(c).over(so_far))
    return (reports.withColumns({"revenue_change": change("total_revenue").cast("decimal(28,2)"), "orders_change": change("total_orders")})
            .filter("total_orders > 0")
            .select(written("known").alias("known_at"), written("month").alias("year_month"),
                    "total_revenue", "total_orders", "revenue_change", "orders_change"))
