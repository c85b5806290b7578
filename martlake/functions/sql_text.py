"""The cleaning expressions written as portable SQL text (DuckDB dialect).

They restate the rules of the column functions in this package in plain SQL
so that jobs can be checked against an independent SQL formulation over the
same tables.
"""

from __future__ import annotations

# (pattern, year group, month group, day group), in the order they are tried.
_DATE_LAYOUTS = [
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 1, 2, 3),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1),
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 3, 1, 2),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 1, 2),
]


def mixed_date(x: str) -> str:
    parts = []
    for pat, y, m, d in _DATE_LAYOUTS:
        iso = (
            f"regexp_extract({x}, '{pat}', {y}) || '-' || lpad(regexp_extract({x}, '{pat}', {m}), 2, '0')"
            f" || '-' || lpad(regexp_extract({x}, '{pat}', {d}), 2, '0')"
        )
        parts.append(f"CASE WHEN regexp_full_match({x}, '{pat}') THEN try_cast({iso} AS DATE) END")
    return "coalesce(" + ", ".join(parts) + ")"


def decimal_of(x: str, t: str = "DECIMAL(38,6)") -> str:
    return f"try_cast(trim({x}) AS {t})"


def phone(x: str) -> str:
    d = decimal_of(x)
    digits = f"CAST(abs(CASE WHEN {d} >= 0 THEN floor({d}) ELSE ceil({d}) END) AS VARCHAR)"
    return f"CASE WHEN length({digits}) >= 10 THEN '+91-' || right({digits}, 10) END"


def title(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform("
        f"regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)', 1), lambda r: upper(r[1]) || lower(r[2:])), '') END"
    )


def whole(x: str) -> str:
    d = decimal_of(x)
    return f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS INTEGER) END"


def money(x: str) -> str:
    return f"try_cast(round({decimal_of(x)}, 2) AS DECIMAL(10,2))"


def numeric_key(x: str) -> str:
    d = decimal_of(x, "DECIMAL(38,18)")
    return f"CASE WHEN {d} IS NOT NULL THEN 'n:' || CAST({d} AS VARCHAR) WHEN {x} IS NOT NULL THEN 't:' || {x} END"


def email_key(x: str) -> str:
    return f"strip_accents(lower({x}))"


def normalized_email(x: str) -> str:
    return f"strip_accents(lower(trim({x}, ' \t\n\r')))"
