"""Derived columns of the enriched feed: calendar, age band and estimated profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.functions import age_band, calendar_columns
from salesmart.schemas import FEED_COLUMNS

ENRICHED_COLUMNS = (
    *FEED_COLUMNS,
    "year", "quarter", "month", "month_name", "week", "day_of_week", "day_name",
    "is_weekend", "date_key", "year_month", "age_group", "profit", "profit_margin_pct",
)


def profit_of(total: str = "total_amount", params: Params = DEFAULT):
    """Estimated profit: the total times the margin, held exactly as decimal(21,4)."""
    return (F.col(total) * F.lit(params.margin)).cast("decimal(21,4)")


def enrich(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Add the 13 derived columns to clean rows; extra input columns are kept at the end."""
    extra = [c for c in clean.columns if c not in FEED_COLUMNS]
    derived = calendar_columns(F.col("date"))
    derived["age_group"] = age_band(F.col("age"), params.age_edges, params.age_labels)
    derived["profit"] = profit_of("total_amount", params)
    derived["profit_margin_pct"] = F.lit(params.margin_pct).cast("double")
    return clean.select(*FEED_COLUMNS, *[v.alias(k) for k, v in derived.items()], *extra)
