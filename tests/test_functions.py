import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martlake.functions import (
    clean_phone,
    email_match_key,
    normalized_email,
    numeric_text_key,
    parse_mixed_date,
    parse_money,
    parse_whole_number,
    title_case,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mixed_dates(spark):
    values = ["2024-01-05", "2024-1-5", "04/01/2024", "12/25/2024", "31/02/2024", "02-29-2024", "02-29-2023",
              " 2024-01-05", "2024-01-05 10:00:00", "24-01-05", "2024-13-01", None, "", "1/1/2024"]
    got = one_col(spark, values, parse_mixed_date)
    assert got == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 4), dt.date(2024, 12, 25), None,
        dt.date(2024, 2, 29), None, None, None, None, None, None, None, dt.date(2024, 1, 1),
    ]


def test_iso_dates_map_to_themselves(spark):
    df = spark.range(0, 800).select(F.date_add(F.lit(dt.date(2023, 1, 1)), F.col("id").cast("int")).alias("d"))
    bad = df.filter(parse_mixed_date(F.date_format("d", "yyyy-MM-dd")) != F.col("d")).count()
    assert bad == 0


def test_phones(spark):
    values = ["9876543210", "+91-9876543210", "+919876543210", "09876543210", "9.87654321E9", "98765 43210",
              "12345", None, "abc", " 9876543210 ", "-9876543210", "9876543210.7"]
    assert one_col(spark, values, clean_phone) == [
        "+91-9876543210", None, "+91-9876543210", "+91-9876543210", "+91-9876543210", None, None, None, None,
        "+91-9876543210", "+91-9876543210", "+91-9876543210",
    ]


def test_title_case(spark):
    values = ["t-shirts & tops", "ELECTRONICS", "home  and garden ", None, "éCOLE 2nd", "", "o'neil"]
    got = one_col(spark, values, title_case)
    assert got == ["T-Shirts & Tops", "Electronics", "Home  And Garden ", None, "École 2Nd", "", "O'Neil"]
    again = spark.createDataFrame([(g,) for g in got], "v string").select(title_case("v")).collect()
    assert [r[0] for r in again] == got


def test_numbers(spark):
    values = ["2", "2.0", " 3", "1e2", "1.5", "two", None, "-1", "0", "99999999999"]
    assert one_col(spark, values, parse_whole_number) == [2, 2, 3, 100, None, None, None, -1, 0, None]
    prices = ["10", " 12.5", "19.995", "NA", "N/A", "null", "NaN", "-", "free", "", None, "1,299.00", "-3.50"]
    assert one_col(spark, prices, parse_money) == [
        Decimal("10.00"), Decimal("12.50"), Decimal("20.00"), None, None, None, None, None, None, None, None, None,
        Decimal("-3.50"),
    ]
    keys = one_col(spark, ["1", "1.0", " 1", "1.00", "one", None, "one "], numeric_text_key)
    assert keys[0] == keys[1] == keys[2] == keys[3]
    assert keys[4] != keys[6] and keys[5] is None


def test_email_keys(spark):
    # Made-up addresses for the test.
    values = ["José@Example.test", "jose@example.test", " JOSE@example.test ", "zoë@x.test"]
    keys = one_col(spark, values, email_match_key)
    assert keys[0] == keys[1] != keys[2]
    norm = one_col(spark, values, normalized_email)
    assert norm[:3] == ["jose@example.test"] * 3 and norm[3] == "zoe@x.test"


def test_normalize_nulls(spark):
    from martlake.operators.cleaning import normalize_nulls

    df = spark.createDataFrame(
        [("NA", 1.0, "x"), ("N/A", float("nan"), " NA"), ("ok", None, "null"), ("", 2.0, None)],
        "a string, b double, c string",
    )
    got = normalize_nulls(df).collect()
    assert [tuple(r) for r in got] == [(None, 1.0, "x"), (None, None, " NA"), ("ok", None, None), (None, 2.0, None)]
    only_a = normalize_nulls(df, ["a"]).collect()
    assert only_a[2]["c"] == "null"


def test_phone_digits_mode(spark):
    values = ["+91-9876543210", "98765 43210", "(0) 98765-43210", "12345", None]
    got = one_col(spark, values, lambda c: clean_phone(c, mode="digits"))
    assert got == ["+91-9876543210", "+91-9876543210", "+91-9876543210", None, None]
