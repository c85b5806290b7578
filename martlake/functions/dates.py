"""Parsing of the mixed date formats found in the shop exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input layouts, tried in this order; the first that matches the whole
# text and names a real calendar day wins.  Slash dates are read day-first,
# dash dates with the year last are read month-first.
DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M-d-yyyy", "M/d/yyyy")

# Each layout as a full-text pattern, and its parts in the order year, month, day.
_LAYOUTS = {
    "yyyy-M-d": (r"^(\d{4})-(\d{1,2})-(\d{1,2})\z", None),
    "d/M/yyyy": (r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", "$3-$2-$1"),
    "M-d-yyyy": (r"^(\d{1,2})-(\d{1,2})-(\d{4})\z", "$3-$1-$2"),
    "M/d/yyyy": (r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", "$3-$1-$2"),
}


def _one_layout(c: Column, layout: str) -> Column:
    pattern, parts = _LAYOUTS[layout]
    iso = c if parts is None else F.regexp_replace(c, pattern, parts)
    # The cast gives NULL for 31 February or month 13, not an error.
    return F.when(c.rlike(pattern), iso.try_cast("date"))


def parse_mixed_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse text into a date with the first matching layout, else NULL.

    The text is not trimmed: surrounding spaces or a time of day make the value
    unparseable, as does NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[_one_layout(c, f) for f in formats])


def date_key(c: Column | str) -> Column:
    """Integer yyyymmdd key of a date column (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
