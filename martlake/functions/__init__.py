"""Column expressions used by the cleaning and reporting jobs.

All helpers return :class:`pyspark.sql.Column` objects built only from Spark
built-in functions, so they stay inside whole-stage code generation.
"""

from martlake.functions.dates import DATE_FORMATS, parse_mixed_date, date_key
from martlake.functions.numbers import (
    parse_decimal,
    parse_money,
    parse_whole_number,
    numeric_text_key,
)
from martlake.functions.phones import clean_phone
from martlake.functions.text import title_case, fold_accents, email_match_key, normalized_email

__all__ = [
    "DATE_FORMATS",
    "parse_mixed_date",
    "date_key",
    "parse_decimal",
    "parse_money",
    "parse_whole_number",
    "numeric_text_key",
    "clean_phone",
    "title_case",
    "fold_accents",
    "email_match_key",
    "normalized_email",
]
