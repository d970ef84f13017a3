from decimal import Decimal

from pyspark.sql import functions as F

from feeds import DIRTY, feed
from salesmart.operators import cleaning, dimensions, features


def test_dirty_feed_gives_expected_rows(spark):
    clean = cleaning.clean_feed(feed(spark, DIRTY)).orderBy("transaction_id").collect()
    got = [(r.transaction_id, r.customer_id, r.product_category, r.total_amount, r.region) for r in clean]
    assert got == [
        (1, "C1", "Beauty", Decimal("100.00"), "Northvale"),
        (2, "C2", "Clothing", Decimal("90.00"), "Highmoor"),
        (5, "C1", "Men'S Footwear", Decimal("300.00"), "Amber Plains"),
        (6, "C5", "Beauty", Decimal("200.00"), "Old Harbour"),
        (7, "C6", "Electronics", Decimal("500.00"), "Highmoor"),
    ]


def test_first_copy_with_quantity_zero_removes_the_transaction(spark):
    ids = {r.transaction_id for r in cleaning.clean_feed(feed(spark, DIRTY)).collect()}
    assert 3 not in ids and 4 not in ids


def test_first_copy_is_file_order_not_arrival_order(spark):
    late_file = feed(spark, [(10, "2023-05-01", "A", "Male", "30", "Toys", "1", "5", "5", "Highmoor")], batch_id=9)
    early_file = feed(spark, [(10, "2023-05-02", "B", "Male", "30", "Toys", "2", "5", "10", "Highmoor")], batch_id=2)
    row = cleaning.clean_feed(late_file.unionByName(early_file)).first()
    assert (row.customer_id, row.quantity) == ("B", 2)


def test_audit_and_quarantine_account_for_every_line(spark):
    raw = feed(spark, DIRTY + [DIRTY[0]], start_line=1)
    raw = raw.unionByName(raw.limit(1))
    audit = cleaning.clean_audit(raw).first()
    kept = cleaning.clean_feed(raw).count()
    assert audit.rows_kept == kept
    assert audit.rows_in == raw.count() == (audit.dropped_bad_date + audit.dropped_duplicate
                                            + audit.dropped_not_positive + audit.rows_kept)
    q = cleaning.quarantine_rows(raw)
    by_reason = {r["reason"]: r["count"] for r in q.groupBy("reason").count().collect()}
    assert by_reason == {"bad_date": audit.dropped_bad_date, "duplicate": audit.dropped_duplicate,
                         "not_positive": audit.dropped_not_positive}
    assert q.count() + kept == raw.count()


def test_lines_without_id_are_one_transaction(spark):
    # Made-up lines that lack an id: the first is kept, the others repeat it.
    raw = feed(spark, [(None, "2023-01-01", "C1", "Male", "30", "Toys", "1", "5", "5", "Highmoor")] * 3 + DIRTY)
    quarantined = cleaning.quarantine_rows(raw)
    assert [r.reason for r in quarantined.where("transaction_id is null").collect()] == ["duplicate"] * 2
    assert quarantined.count() + cleaning.clean_feed(raw).count() == raw.count()


def test_judged_transactions_give_rows_and_audit(spark):
    raw = feed(spark, DIRTY + [DIRTY[0], (None, "never", *DIRTY[0][2:]), (8, "never", *DIRTY[0][2:])])
    judged = cleaning.judged_transactions(raw)
    kept = judged.where("step = 'kept'").drop("step", "lines", "dated_lines")
    assert sorted(map(str, kept.collect())) == sorted(map(str, cleaning.clean_rows(raw).collect()))
    assert cleaning.audit_of(judged).collect() == cleaning.clean_audit(raw).collect()
    assert cleaning.audit_of(judged.limit(0)).first().rows_in == 0


def test_first_seen_customer_and_product_numbering(spark):
    rows = features.enrich(cleaning.clean_rows(feed(spark, DIRTY)))
    c1 = dimensions.customer_dimension(rows).filter(F.col("customer_id") == "C1").first()
    assert (c1.age, c1.age_group, c1.gender) == (24, "18-24", "Female")
    products = dimensions.product_dimension(rows).orderBy("product_id").collect()
    assert [(p.product_id, p.category) for p in products] == [
        (1, "Beauty"), (2, "Clothing"), (3, "Men'S Footwear"), (4, "Electronics")]


def test_unknown_region_keeps_its_fact_row(spark):
    master = spark.createDataFrame([(1, 1, "Northvale", "Northvale", None), (2, 2, "Highmoor", "Highmoor", "X")],
                                   "seq int, region_id int, region_name string, state string, country string")
    rows = cleaning.clean_rows(feed(spark, DIRTY))
    dim_region = dimensions.region_dimension(master)
    fact = dimensions.fact_sales(rows, dimensions.product_dimension(rows), dim_region)
    region_of = {r.transaction_id: r.region_id for r in fact.collect()}
    assert region_of == {1: 1, 2: 2, 5: None, 6: None, 7: 2}


def test_region_upsert_replaces_by_id_or_name(spark):
    master = spark.createDataFrame([
        (1, 1, "A", "a", None), (2, 2, "B", "b", None), (3, 3, "B", "b2", None),
        (4, 1, "C", "c", "Z"), (5, 5, "D", "d", None)],
        "seq int, region_id int, region_name string, state string, country string")
    dim = {r.region_id: (r.region_name, r.state, r.country)
           for r in dimensions.region_dimension(master).collect()}
    assert dim == {1: ("C", "c", "Z"), 3: ("B", "b2", "India"), 5: ("D", "d", "India")}


def test_number_in_order_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(b, l) for b in (3, 1, 2) for l in (5, 1, 9)], "b long, l long")
    out = dimensions.number_in_order(df, "b", ["l"], "id").orderBy("id").collect()
    assert [r.id for r in out] == list(range(1, 10))
    assert [(r.b, r.l) for r in out] == sorted((r.b, r.l) for r in out)
