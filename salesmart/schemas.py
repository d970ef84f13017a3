"""Explicit schemas of the landed tables; nothing is ever inferred."""

from pyspark.sql import types as T

POS_FEED = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price_per_unit", T.StringType()),
    T.StructField("total_amount", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FEED_FILES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("header_line", T.StringType()),
])

REGION_MASTER = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
])

SAVED_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLES = {
    "pos_feed": POS_FEED,
    "feed_files": FEED_FILES,
    "region_master": REGION_MASTER,
    "saved_views": SAVED_VIEWS,
}

# The ten columns of a till export, in file order, with their CSV headers.
FEED_COLUMNS = (
    "transaction_id", "date", "customer_id", "gender", "age", "product_category",
    "quantity", "price_per_unit", "total_amount", "region",
)
# Lineage columns recording where each landed line came from.
LINEAGE_COLUMNS = ("batch_id", "line_no", "loaded_at")
