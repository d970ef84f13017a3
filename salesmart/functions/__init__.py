"""Column expressions shared by the operators: text, numbers, calendar, statistics."""

from salesmart.functions.calendar import age_band, calendar_columns, month_start, year_month
from salesmart.functions.numbers import (
    parse_date, parse_decimal, parse_int, ratio, round_half_even, round_half_up,
)
from salesmart.functions.text import blank_to_null, strip_ws, title_case

__all__ = [
    "age_band", "calendar_columns", "month_start", "year_month",
    "parse_date", "parse_decimal", "parse_int", "ratio", "round_half_even", "round_half_up",
    "blank_to_null", "strip_ws", "title_case",
]
