"""Text helpers: title case and accent folding."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    All other letters become lower case and non-letters are kept, so
    ``'t-shirts & tops'`` becomes ``'T-Shirts & Tops'``.  Spark's ``initcap``
    only starts words after spaces, so the text is split into runs of letters
    and non-letters instead.  NULL stays NULL.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(runs, lambda r: F.concat(F.upper(F.left(r, F.lit(1))), F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(fixed, "")


def _accent_table() -> tuple[str, str]:
    """Characters with a one-letter base form, built from Unicode decomposition.

    A letter maps to its decomposition with combining marks removed when that
    leaves exactly one character.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0xD800):
        ch = chr(cp)
        base = "".join(b for b in unicodedata.normalize("NFD", ch) if not unicodedata.combining(b))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def fold_accents(c: Column | str) -> Column:
    """Replace accented letters by their base letter (``é`` → ``e``), however the accent is stored."""
    return F.translate(F.regexp_replace(_col(c), r"\p{M}+", ""), _ACCENTED, _PLAIN)


def email_match_key(c: Column | str) -> Column:
    """Key under which two emails are equal ignoring case and accents.

    Surrounding spaces still matter.
    """
    return fold_accents(F.lower(_col(c)))


def normalized_email(c: Column | str) -> Column:
    """Email trimmed of surrounding white space, with accents removed, lower-cased."""
    return fold_accents(F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", "")))
