"""Reading numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any amount in the exports, with enough fraction digits that
# reading a number never rounds it to the next cent or whole number.
WIDE_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, decimal_type: str = WIDE_DECIMAL) -> Column:
    """Trimmed text read as a decimal number (sign, fraction, exponent), else NULL.

    Tokens such as ``NA``, ``NaN``, ``free``, ``-`` or ``1,299.00`` are not numbers.
    """
    return _try_cast(F.trim(_col(c)), decimal_type)


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def parse_money(c: Column | str) -> Column:
    """Text read as a number and rounded half-up to cents, as decimal(10,2).

    NULL when the text is not a number or does not fit decimal(10,2).
    """
    return _try_cast(F.round(parse_decimal(c), 2), "decimal(10,2)")


def parse_whole_number(c: Column | str) -> Column:
    """Trimmed text holding a whole number (``2``, ``2.0``, ``1e2``) as int, else NULL."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), _try_cast(d, "int"))


def numeric_text_key(c: Column | str) -> Column:
    """Comparison key that makes equal numbers equal ('1' and '1.0').

    Values that are numbers map to their canonical decimal text; other text
    keeps its exact (untrimmed) form under a distinct prefix.  NULL stays NULL.
    """
    c = _col(c)
    d = parse_decimal(c, "decimal(38,18)")
    return F.when(d.isNotNull(), F.concat(F.lit("n:"), d.cast("string"))).when(
        c.isNotNull(), F.concat(F.lit("t:"), c)
    )
