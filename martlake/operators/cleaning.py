"""Row-level cleaning jobs over the raw exports.

Each job keeps one output row per input row (or per kept row for the dedup
jobs) and uses only built-in column expressions, so Spark runs them as
narrow, code-generated stages; the dedup jobs add one aggregation shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import clean_phone, numeric_text_key, parse_mixed_date, sql_text, title_case
from martlake.operators.keys import flag_first, with_file_position
from martlake.schemas import RAW_TEXT_COLUMNS


# Texts that stand for a missing value in exports of spreadsheets and data frames.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)


def normalize_nulls(df: DataFrame, columns: list[str] | None = None, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn missing-value tokens into NULL in text columns, and NaN into NULL in floating columns.

    Only exact tokens are replaced; other text, including its spaces, is kept.
    ``columns`` defaults to every string and floating-point column.
    """
    from pyspark.sql import types as T

    out = df
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            out = out.withColumn(f.name, F.when(~c.isin(*tokens), c))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out = out.withColumn(f.name, F.nanvl(c, F.lit(None).cast(f.dataType)))
    return out


def missing_value_tokens(df: DataFrame, source: str, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """One row per missing-value token in the text columns of a raw export, with its place."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in RAW_TEXT_COLUMNS[source]
    ])
    found = F.explode(F.filter(cells, lambda cell: cell["token"].isin(*tokens)))
    return df.select(F.lit(source).alias("source"), "source_file", "line_number", found.alias("cell")).select(
        "source", "source_file", "line_number", "cell.*"
    )


def standardize_dates(raw_sales: DataFrame) -> DataFrame:
    """Parse each sales line's ``transaction_date`` into ``sale_date`` (or NULL)."""
    return raw_sales.select(
        "source_file", "line_number", "transaction_date",
        parse_mixed_date("transaction_date").alias("sale_date"),
    )


def standardize_phones(raw_customers: DataFrame) -> DataFrame:
    """Rewrite each customer phone into the ``+91-`` ten-digit form (or NULL)."""
    return raw_customers.select("source_file", "line_number", "phone", clean_phone("phone").alias("clean_phone"))


def standardize_categories(raw_products: DataFrame) -> DataFrame:
    """Title-case each product category the way the product load stores it."""
    return raw_products.select("source_file", "line_number", "category", title_case("category").alias("clean_category"))


def sales_copy_key() -> list:
    """Columns under which two sales lines are copies of each other.

    Ids, date and status compare as exact text; quantity and price compare as
    numbers when they are numbers ('1' equals '1.0'), else as text.
    """
    return [
        F.col("transaction_id"), F.col("customer_id"), F.col("product_id"),
        numeric_text_key("quantity").alias("_q_key"), numeric_text_key("unit_price").alias("_p_key"),
        F.col("transaction_date"), F.col("status"),
    ]


def dedup_exact_sales(raw_sales: DataFrame) -> DataFrame:
    """Keep the first copy (in file order) of every repeated sales line."""
    cols = RAW_TEXT_COLUMNS["sales"] + ["received_at", "source_file", "line_number"]
    flagged = flag_first(with_file_position(raw_sales), sales_copy_key())
    return flagged.filter("_is_first").select(*cols)


def dedup_customers_by_email(raw_customers: DataFrame) -> DataFrame:
    """Keep the first customer row per exact email; all missing emails are one group."""
    cols = RAW_TEXT_COLUMNS["customers"] + ["source_file", "line_number"]
    flagged = flag_first(with_file_position(raw_customers), ["email"])
    return flagged.filter("_is_first").select(*cols)


# SQL restatements of the row-level jobs above, for checking them.
STANDARDIZE_DATES_SQL = f"""
SELECT source_file, line_number, transaction_date, {sql_text.mixed_date('transaction_date')} AS sale_date
FROM raw_sales"""

STANDARDIZE_PHONES_SQL = f"""
SELECT source_file, line_number, phone, {sql_text.phone('phone')} AS clean_phone FROM raw_customers"""

STANDARDIZE_CATEGORIES_SQL = f"""
SELECT source_file, line_number, category, {sql_text.title('category')} AS clean_category FROM raw_products"""

DEDUP_EXACT_SALES_SQL = f"""
SELECT transaction_id, customer_id, product_id, quantity, unit_price, transaction_date, status, received_at,
       source_file, line_number
FROM (SELECT *, row_number() OVER (
        PARTITION BY transaction_id, customer_id, product_id, {sql_text.numeric_key('quantity')},
                     {sql_text.numeric_key('unit_price')}, transaction_date, status
        ORDER BY source_file, line_number) AS r FROM raw_sales)
WHERE r = 1"""

DEDUP_CUSTOMERS_BY_EMAIL_SQL = """
SELECT customer_id, first_name, last_name, email, phone, city, registration_date, source_file, line_number
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY source_file, line_number) AS r FROM raw_customers)
WHERE r = 1"""

RAW_SALES_SCAN_SQL = f"""
SELECT transaction_id, customer_id, product_id, quantity, unit_price, transaction_date, status, received_at,
       source_file, line_number, rank() OVER (ORDER BY source_file, line_number) AS seq,
       coalesce(transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
         AND {sql_text.whole('quantity')} IS NOT NULL AND {sql_text.decimal_of('unit_price')} IS NOT NULL
         AND {sql_text.mixed_date('transaction_date')} IS NOT NULL, false) AS valid
FROM raw_sales"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT product_id, first_seen, row_number() OVER (ORDER BY first_seen, product_id) AS product_key
FROM (SELECT product_id, min(seq) AS first_seen
      FROM (SELECT product_id, rank() OVER (ORDER BY source_file, line_number) AS seq FROM raw_products)
      WHERE product_id IS NOT NULL GROUP BY product_id)"""

INSERT_IF_ABSENT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY source_file, line_number) AS rn, {sql_text.email_key('email')} AS m
           FROM raw_customers WHERE email IS NOT NULL),
sk AS (SELECT {sql_text.email_key('email')} AS m, min(customer_id) AS skey FROM stored_customers GROUP BY 1),
u AS (SELECT r.*, row_number() OVER (PARTITION BY r.m ORDER BY source_file, line_number, rn) AS mr
      FROM r LEFT JOIN sk USING (m) WHERE sk.skey IS NULL),
n AS (SELECT rn, m, (SELECT coalesce(max(customer_id), 0) FROM stored_customers)
                     + row_number() OVER (ORDER BY source_file, line_number, rn) AS k FROM u WHERE mr = 1)
SELECT r.source_file, r.line_number, r.customer_id, r.email,
       CASE WHEN own.rn IS NOT NULL THEN 'new' ELSE 'existing' END AS outcome,
       coalesce(sk.skey, nb.k) AS customer_key
FROM r LEFT JOIN sk USING (m) LEFT JOIN n own ON own.rn = r.rn LEFT JOIN n nb ON sk.skey IS NULL AND nb.m = r.m"""
