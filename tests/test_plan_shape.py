"""Plans stay in the JVM, push filters and columns to the scan, and pre-aggregate
the fact before joining dimensions."""

from salesmart import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpis_have_no_python_evaluation(spark, small_dir):
    for name in ("region_revenue", "category_revenue", "gender_revenue", "trend_by_region",
                 "forecast_all_models", "dashboard_slice", "clean_feed", "fact_sales"):
        plan = _plan(getattr(runs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(runs.normalize_headers(spark, small_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "header_line" in schema and "file_name" not in schema and "declared_rows" not in schema


def test_file_filter_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F
    from salesmart.operators import cleaning
    from salesmart.sources.tables import read_table
    feed = read_table(spark, small_dir, "pos_feed").filter(F.col("batch_id") == 900000001)
    plan = _plan(cleaning.clean_feed(feed))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,900000001)" in plan


def test_region_master_is_broadcast(spark, small_dir):
    plan = _plan(runs.region_revenue(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_extracts_do_not_clean_the_feed_again(spark, small_dir, monkeypatch):
    used = []
    monkeypatch.setattr(runs.extracts, "build_extracts", lambda wh, forecasts, params: used.extend([wh, forecasts]) or {})
    monkeypatch.setattr(runs.extracts, "extract_bundle", lambda spark, found, out: None)
    runs.extract_bundle(spark, small_dir)
    wh, forecasts = used
    for table in (wh.sales_transactions(), wh.agg_monthly_kpis, wh.agg_region_performance, forecasts):
        files = table.inputFiles()
        assert files and not any("pos_feed" in f for f in files)


def test_repeated_ids_go_to_the_feed(spark, small_dir):
    # Without automatic broadcasts, as when the planner expects the ids to be many.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(runs.duplicate_transactions(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_views_read_stored_sales(spark, small_dir):
    files = runs.dashboard_slice(spark, small_dir).inputFiles()
    assert files and not any("pos_feed" in f for f in files)
