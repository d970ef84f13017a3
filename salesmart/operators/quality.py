"""Data-quality checks over the warehouse, forecasts and extracts.

Every check returns rows ``(check, table_name, observed, passed)``. Rules on one
table are computed in one aggregate over one scan and unpivoted with ``inline``;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params

CHECK_COLUMNS = ("check", "table_name", "observed", "passed")


def _row(check: str, table: str, observed: Column, passed: Column) -> Column:
    return F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                    observed.cast("double").alias("observed"), passed.alias("passed"))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)) == 0


def _rows(one_row: DataFrame, *rows: Column) -> DataFrame:
    return one_row.select(F.inline(F.array(*rows)))


def _union(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def _dup_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows minus distinct key values; a null key is one value."""
    return df.agg((F.count(F.lit(1)) - F.countDistinct(F.struct(*keys))).alias("o"))


UNIQUE_KEYS = {
    "fact_sales": ["transaction_id"],
    "dim_customers": ["customer_id"],
    "dim_products": ["product_id"],
    "dim_date": ["date_key"],
    "dim_region": ["region_id"],
    "agg_monthly_kpis": ["year_month"],
    "agg_category_performance": ["year_month", "category"],
    "agg_region_performance": ["year_month", "region_name"],
}


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Each warehouse table's key is unique."""
    return _union(*[
        _rows(_dup_count(tables[name], keys), _row("unique", name, F.col("o"), _zero(F.col("o"))))
        for name, keys in UNIQUE_KEYS.items()])


def check_not_null(fact: DataFrame) -> DataFrame:
    """No fact row lacks a total or a region key."""
    agg = fact.agg(F.count_if(F.col("total_amount").isNull()).alias("t"),
                   F.count_if(F.col("region_id").isNull()).alias("r"))
    return _rows(agg, _row("not_null:total_amount", "fact_sales", F.col("t"), _zero(F.col("t"))),
                 _row("not_null:region_id", "fact_sales", F.col("r"), _zero(F.col("r"))))


def check_ranges(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                 params: Params = DEFAULT) -> DataFrame:
    """Positive totals and quantities, dates in range, ages in range, positive prices."""
    lo, hi = F.to_date(F.lit(params.date_from)), F.to_date(F.lit(params.date_to))
    f = fact.agg(F.count_if(F.col("total_amount") <= 0).alias("t"),
                 F.count_if(F.col("quantity") <= 0).alias("q"),
                 F.count_if((F.col("date_key") < lo) | (F.col("date_key") > hi)).alias("d"))
    c = dim_customers.agg(F.count_if((F.col("age") < params.age_min) | (F.col("age") > params.age_max)).alias("a"))
    p = dim_products.agg(F.count_if(F.col("price_per_unit") <= 0).alias("p"))
    return _union(
        _rows(f, _row("positive_total", "fact_sales", F.col("t"), _zero(F.col("t"))),
              _row("positive_quantity", "fact_sales", F.col("q"), _zero(F.col("q"))),
              _row("date_in_range", "fact_sales", F.col("d"), _zero(F.col("d")))),
        _rows(c, _row("age_in_range", "dim_customers", F.col("a"), _zero(F.col("a")))),
        _rows(p, _row("positive_price", "dim_products", F.col("p"), _zero(F.col("p")))))


def check_row_counts(feed: DataFrame, clean: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Cleaning kept every line; the fact holds every clean row; no dimension is empty."""
    raw_n = feed.agg(F.count(F.lit(1)).alias("raw"))
    clean_n = clean.agg(F.count(F.lit(1)).alias("clean"))
    fact_n = tables["fact_sales"].agg(F.count(F.lit(1)).alias("fact"))
    counts = raw_n.crossJoin(clean_n).crossJoin(fact_n)
    dims = [(name, tables[name].agg(F.count(F.lit(1)).alias("n")))
            for name in ("dim_date", "dim_customers", "dim_products", "dim_region")]
    return _union(
        _rows(counts,
              _row("raw_equals_clean", "pos_feed", F.col("raw") - F.col("clean"),
                   (F.col("raw") - F.col("clean")) == 0),
              _row("fact_equals_clean", "fact_sales", F.col("clean") - F.col("fact"),
                   (F.col("clean") - F.col("fact")) == 0)),
        *[_rows(d, _row("not_empty", name, F.col("n"), F.col("n") > 0)) for name, d in dims])


def _orphans(fact: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose key is null or matches no dimension row (keys pre-aggregated)."""
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    keys = dim.select(F.col(dim_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return per_key.join(keys, key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("o"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    fact = tables["fact_sales"]
    specs = [("fk_date", "date_key", "dim_date", "date_key"),
             ("fk_customer", "customer_id", "dim_customers", "customer_id"),
             ("fk_product", "product_id", "dim_products", "product_id"),
             ("fk_region", "region_id", "dim_region", "region_id")]
    return _union(*[
        _rows(_orphans(fact, key, tables[dim], dim_key),
              _row(check, "fact_sales", F.col("o"), _zero(F.col("o"))))
        for check, key, dim, dim_key in specs])


def _sym_diff(values: DataFrame, expected: DataFrame) -> DataFrame:
    """Size of the symmetric difference of two value sets (null is a value)."""
    a, b = values.distinct(), expected.distinct()
    left = a.subtract(b).agg(F.count(F.lit(1)).alias("x"))
    right = b.subtract(a).agg(F.count(F.lit(1)).alias("y"))
    return left.crossJoin(right).select((F.col("x") + F.col("y")).alias("o"))


def _literal_set(anchor: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """A one-column table of literal values, built off ``anchor``'s session."""
    return anchor.sparkSession.createDataFrame([(v,) for v in values], "v string")


def check_value_sets(dim_products: DataFrame, region_perf: DataFrame, dim_region: DataFrame,
                     forecasts: DataFrame, dim_customers: DataFrame, params: Params = DEFAULT) -> DataFrame:
    cats = _sym_diff(dim_products.select(F.col("category").alias("v")), _literal_set(dim_products, params.categories))
    regions = _sym_diff(region_perf.select(F.col("region_name").alias("v")),
                        dim_region.select(F.col("region_name").alias("v")))
    models = _sym_diff(forecasts.select(F.col("model").alias("v")), _literal_set(forecasts, params.model_names()))
    genders = (dim_customers.select(F.col("gender").alias("v")).filter(F.col("v").isNotNull()).distinct()
               .filter(~F.col("v").isin(list(params.genders))).agg(F.count(F.lit(1)).alias("o")))
    return _union(
        _rows(cats, _row("categories", "dim_products", F.col("o"), _zero(F.col("o")))),
        _rows(regions, _row("regions", "agg_region_performance", F.col("o"), _zero(F.col("o")))),
        _rows(models, _row("forecast_models", "forecast_all_models", F.col("o"), _zero(F.col("o")))),
        _rows(genders, _row("genders", "dim_customers", F.col("o"), _zero(F.col("o")))))


def check_reconciliation(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact revenue against the monthly rollup, the product join and the region rollup."""
    fact = tables["fact_sales"]
    r = fact.agg(F.sum("total_amount").alias("r"))
    m = tables["agg_monthly_kpis"].agg(F.sum("total_revenue").alias("m"))
    per_product = fact.groupBy("product_id").agg(F.sum("total_amount").alias("_s"))
    p = (per_product.join(tables["dim_products"].select("product_id"), "product_id")
         .agg(F.sum("_s").alias("p")))
    g = tables["agg_region_performance"].agg(F.sum("revenue").alias("g"))
    both = r.crossJoin(m).crossJoin(p).crossJoin(g)

    def diff(x):
        return F.abs(F.coalesce(F.col("r"), F.lit(0)) - F.coalesce(F.col(x), F.lit(0))).cast("double")
    return _rows(both,
                 _row("revenue_vs_monthly", "agg_monthly_kpis", diff("m"), diff("m") < 0.005),
                 _row("revenue_vs_products", "dim_products", diff("p"), diff("p") < 0.005),
                 _row("revenue_vs_regions", "agg_region_performance", diff("g"), diff("g") < 0.05))


def check_metric_bounds(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    a = fact.agg(F.avg(F.col("total_amount").cast("double")).alias("o"))
    ok = F.coalesce((F.col("o") > params.aov_low) & (F.col("o") < params.aov_high), F.lit(False))
    return _rows(a, _row("avg_order_value", "fact_sales", F.col("o"), ok))


def check_period_coverage(monthly: DataFrame, params: Params = DEFAULT) -> DataFrame:
    a = monthly.agg(F.count_if(F.col("year_month").startswith(f"{params.year}-")).alias("o"))
    return _rows(a, _row("months_in_year", "agg_monthly_kpis", F.col("o"), F.col("o") == 12))


def check_model_outputs(forecasts: DataFrame, region_index: DataFrame, params: Params = DEFAULT) -> DataFrame:
    ens = params.model_names()[3]
    f = forecasts.agg(
        F.count_if(~F.coalesce(F.col("predicted_revenue") > 0, F.lit(False))).alias("p"),
        F.count_if((F.col("model") == ens) & ~F.coalesce(F.col("lower_ci") < F.col("upper_ci"), F.lit(False))).alias("b"))
    s = region_index.agg(F.count_if(~F.coalesce(F.col("seasonal_index") > 0, F.lit(False))).alias("s"))
    return _union(
        _rows(f, _row("positive_predictions", "forecast_all_models", F.col("p"), _zero(F.col("p"))),
              _row("band_order", "forecast_all_models", F.col("b"), _zero(F.col("b")))),
        _rows(s, _row("positive_seasonal_index", "region_seasonal_index", F.col("s"), _zero(F.col("s")))))
