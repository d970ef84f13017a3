"""Text clean-up expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the characters Python's str.isspace() accepts.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Runs of letters, or runs of anything else; title case works run by run.
_RUNS = r"(\p{L}+|[^\p{L}]+)"
# Values for which Spark's initcap (words split on spaces) already gives title case.
_SIMPLE = r"^[\p{L} ]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Strip white space; an empty result becomes null.

    Most values begin and end with a visible ASCII character. These are taken as they are,
    since trimming costs several times more than looking at both ends."""
    raw, s = _col(c), strip_ws(c)
    visible = F.substring(raw, 1, 1).between("!", "~") & F.substring(raw, -1, 1).between("!", "~")
    return F.when(visible, raw).when(s != F.lit(""), s)


def title_case(c: Column | str) -> Column:
    """Upper-case a letter whose previous character is not a letter, lower-case the rest.

    ``men's footwear`` becomes ``Men'S Footwear`` and ``décor`` becomes ``Décor``.
    Values made of letters and spaces only take the cheap ``initcap`` path.
    """
    s = _col(c)
    runs = F.regexp_extract_all(s, F.lit(_RUNS), 1)
    by_runs = F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    return F.when(s.rlike(_SIMPLE), F.initcap(s)).otherwise(by_runs)
