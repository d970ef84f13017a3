"""Calendar and age-band columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.config import AGE_EDGES, AGE_LABELS


def year_month(d: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(d, "yyyy-MM")


def month_start(ym: Column) -> Column:
    """First day of the month named by ``yyyy-MM`` text."""
    return F.to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Year, quarter, month, full English month and day names, ISO week,
    weekday with Monday 0, weekend flag, the date key and ``yyyy-MM``."""
    weekday = F.weekday(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "week": F.weekofyear(d),
        "day_of_week": weekday,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0),
        "date_key": d,
        "year_month": year_month(d),
    }


def age_band(age: Column, edges: tuple[int, ...] = AGE_EDGES,
             labels: tuple[str, ...] = AGE_LABELS) -> Column:
    """Right-closed bands ``(edges[i], edges[i+1]]``; null outside them or for a null age."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (age > lo) & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
