"""Parsing of typed numbers and dates, and the two rounding rules the reports use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import _col, strip_ws

# They end with \z, since $ would also match before a line break at the end.
_INT = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Regular expression a date must match for each accepted layout.
_DATE_SHAPES = {
    "yyyy-MM-dd": _ISO_DATE,
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}


def _matching(c: Column | str, shape: str, parse: Callable[[Column], Column]) -> Column:
    """``parse`` of the text if it has the ``shape`` once white space is stripped, else null.
    Text that has it already is not stripped, which would take longer than parsing it."""
    raw, s = _col(c), strip_ws(c)
    return F.when(raw.rlike(shape), parse(raw)).when(s.rlike(shape), parse(s))


def parse_int(c: Column | str) -> Column:
    """Optional minus sign and digits, after stripping; anything else is null."""
    return _matching(c, _INT, lambda s: s.try_cast("int"))


def parse_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Plain decimal text (no grouping commas) held to ``scale`` places, half away from zero."""
    return _matching(c, _DECIMAL, lambda s: s.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """A real calendar date in one of ``formats``; impossible dates and other layouts are null."""
    def parsed(fmt: str) -> Column:
        if fmt == "yyyy-MM-dd":  # Spark's own date text, for which a cast does without a formatter
            return _matching(c, _ISO_DATE, lambda s: s.try_cast("date"))
        s = strip_ws(c)
        return F.when(s.rlike(_DATE_SHAPES.get(fmt, ".")), F.try_to_date(s, fmt))
    return F.coalesce(*[parsed(fmt) for fmt in formats])


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round to ``places`` with halves away from zero."""
    scale = float(10 ** places)
    return F.round(c.cast("double") * scale) / scale + F.lit(0.0)


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round to ``places`` with halves to even."""
    scale = float(10 ** places)
    return F.rint(c.cast("double") * scale) / scale + F.lit(0.0)
