"""Phone number standardization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlake.functions.numbers import parse_decimal

# Country prefix written in front of the ten kept digits.
PHONE_PREFIX = "+91-"


def clean_phone(c: Column | str, prefix: str = PHONE_PREFIX, digits: int = 10, mode: str = "number") -> Column:
    """Rewrite a phone into ``prefix`` + its last ``digits`` digits, or NULL.

    ``mode="number"`` (the shop's rule): the trimmed text is read as a decimal
    number and truncated toward zero; the digits of that integer (leading zeros
    are lost) must number at least ``digits``.  Text that is not a number --
    including the already formatted ``+91-…`` form or a spaced number -- gives
    NULL.  ``mode="digits"`` instead keeps every digit character of the text,
    so formatted and spaced numbers are recovered too.
    """
    if mode == "digits":
        only = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9]", "")
        return F.when(F.length(only) >= digits, F.concat(F.lit(prefix), F.right(only, F.lit(digits))))
    whole = lambda d: F.regexp_extract(d.cast("string"), r"^-?0*(\d+)", 1)
    # Numbers of more than 20 digits only fit with fewer fraction digits.
    text = F.coalesce(whole(parse_decimal(c)), whole(parse_decimal(c, "decimal(38,0)")))
    return F.when(F.length(text) >= digits, F.concat(F.lit(prefix), F.right(text, F.lit(digits))))
