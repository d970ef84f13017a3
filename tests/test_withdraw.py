"""Files taken back out of a stored warehouse leave it as if they had never landed."""

import tempfile

from feeds import feed
from pyspark.sql import functions as F

from salesmart.plans import etl, withdraw
from salesmart.schemas import REGION_MASTER
from salesmart.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _tables(warehouse):
    """Every table, with products by what they are instead of by their ids."""
    tables = {n: df for n, df in warehouse.tables().items() if n != "fact_sales"}
    tables["dim_products"] = tables["dim_products"].drop("product_id")
    tables["sales"] = withdraw.sales_with_attributes(warehouse).drop("product_id")
    tables["enriched"] = warehouse.enriched
    return {name: _rows(df) for name, df in tables.items()}


def test_as_if_never_landed(spark, small_dir):
    lines, master = read_table(spark, small_dir, "pos_feed"), read_table(spark, small_dir, "region_master")
    ids = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())
    first, second = ids[0], ids[len(ids) // 2]
    out = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    products = {(r.category, r.price_per_unit): r.product_id for r in etl.sales_etl(spark, lines, master, out).warehouse.dim_products.collect()}
    withdraw.withdraw_files(spark, lines, [second], out)
    left = withdraw.withdraw_files(spark, lines, [first], out)
    without = lines.filter(~F.col("batch_id").isin(first, second))
    expected = etl.sales_etl(spark, without, master, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    assert _tables(left) == _tables(expected.warehouse)
    assert _rows(spark.read.parquet(f"{out}/clean_audit")) == _rows(expected.audit)
    assert all(products.get((r.category, r.price_per_unit), r.product_id) == r.product_id for r in left.dim_products.collect())
    assert withdraw.withdrawn_files(spark, out) == {first, second}
    before = _rows(left.fact_sales)
    assert _rows(withdraw.withdraw_files(spark, lines, [first], out).fact_sales) == before


def test_blocked_sale_appears_and_an_emptied_month_goes(spark):
    # Made-up lines: file 1 holds a broken first copy of sale 1 and the only sale of January.
    one = feed(spark, [(1, "2023-02-01", "K1", "Male", "30", "Toys", "0", "5", "5", "Highmoor"),
                       (2, "2023-01-05", "K1", "Female", "40", "Beauty", "1", "9", "9", "Highmoor"),
                       (None, "2023-02-07", "K3", "Male", "50", "Toys", "1", "5", "5", "Highmoor")], batch_id=1)
    two = feed(spark, [(1, "2023-02-02", "K1", "Male", "31", "Toys", "2", "5", "10", "Highmoor"),
                       (3, "2023-02-03", "K2", "Male", "20", "Toys", "1", "5", "5", None)], batch_id=2)
    lines, out = one.union(two), tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    loaded = etl.sales_etl(spark, lines, spark.createDataFrame([], REGION_MASTER), out).warehouse
    assert {r.transaction_id for r in loaded.fact_sales.collect()} == {2, 3, None}
    left = withdraw.withdraw_files(spark, lines, [1], out)
    assert [(r.transaction_id, r.gender, r.age, r.quantity) for r in withdraw.sales_with_attributes(left).orderBy("transaction_id").collect()] == [
        (1, "Male", 31, 2), (3, "Male", 20, 1)]
    assert [r.year_month for r in left.agg_monthly_kpis.collect()] == ["2023-02"]
    nothing = withdraw.withdraw_files(spark, lines, [2], out)
    assert all(df.count() == 0 for name, df in nothing.tables().items())
