"""Reports and parsed values against results worked out by hand; all rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from martlake import functions as fn
from martlake.operators import catalog, dimensions, olap, reports
from martlake.plans.warehouse import merge_product_changes

DAY = dt.date


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee", "a@x.test"), (2, "Bo", None, "b@x.test"), (3, "Cy", "Fox", "c@x.test")],
        "customer_id long, first_name string, last_name string, email string")
    orders = spark.createDataFrame(
        [(1, 1, DAY(2024, 1, 31), D("4000.00")), (2, 1, DAY(2024, 3, 1), D("1000.01")), (3, 2, DAY(2024, 3, 2), D("9000.00")),
         (4, 2, DAY(2023, 12, 31), D("10.00")), (5, 3, DAY(2024, 3, 3), D("2500.00")), (6, 3, DAY(2025, 1, 1), D("2500.00"))],
        "order_id long, customer_id long, order_date date, total_amount decimal(12,2)")
    items = spark.createDataFrame(
        [(1, 1, 2, D("3000.00")), (1, 2, 1, D("1000.00")), (2, 2, 1, D("1000.01")), (3, 1, 3, D("9000.00")), (4, 3, 1, D("10.00")),
         (5, 3, 1, D("2500.00")), (6, 3, 1, D("2500.00"))],
        "order_id long, product_id long, quantity int, subtotal decimal(12,2)")
    products = spark.createDataFrame([(1, "Toys"), (2, "Toys"), (3, "Books")], "product_id long, category string")
    return customers, orders, items, products


def test_customer_purchase_history(shop):
    customers, orders, items, _ = shop
    # The third customer spent exactly the threshold and is left out.
    assert [tuple(r) for r in reports.customer_purchase_history(customers, orders, items).collect()] == [
        (2, None, "b@x.test", 2, D("9010.00")), (1, "Ann Lee", "a@x.test", 2, D("5000.01"))]


def test_category_sales(shop):
    assert [tuple(r) for r in reports.category_sales(shop[3], shop[2]).collect()] == [("Toys", 2, 7, D("14000.01"))]


def test_monthly_sales_trend(shop):
    assert [tuple(r) for r in reports.monthly_sales_trend(shop[1]).collect()] == [
        (1, "January", 1, D("4000.00"), D("4000.00")), (3, "March", 3, D("12500.01"), D("16500.01"))]


def test_top_products_rounds_the_share_once(spark):
    fact = spark.createDataFrame([(1, 1, D("1234499.98")), (2, 1, D("8765500.02"))], "product_key long, quantity_sold int, total_amount decimal(12,2)")
    names = spark.createDataFrame([(1, "a", "c"), (2, "b", "c")], "product_key long, product_name string, category string")
    assert [r["revenue_percentage"] for r in olap.top_products(fact, names).collect()] == [D("87.66"), D("12.34")]


def test_category_mean_is_rounded_once(spark):
    prices = spark.range(20001).select(F.lit("c").alias("category"), F.when(F.col("id") < 10000, 10.12).otherwise(10.13).cast("decimal(10,2)").alias("price"))
    assert catalog.category_prices(prices).first()["avg_price"] == 10.13


@pytest.mark.parametrize("function, text, value", [
    (fn.parse_mixed_date, "2024-01-01\n", None),
    (fn.parse_mixed_date, "2024-01-01", DAY(2024, 1, 1)),
    (fn.parse_money, "2.0049999999", D("2.00")),
    (fn.parse_money, " 2.005", D("2.01")),
    (fn.parse_whole_number, "2.0000001", None),
    (fn.parse_whole_number, "2.0", 2),
    (fn.clean_phone, "999999999.9999999", None),
    (fn.clean_phone, "9.87654321E9", "+91-9876543210"),
    (fn.clean_phone, "1234567890123456789012345", "+91-6789012345"),
    (fn.normalized_email, " Éva@x.test", "eva@x.test"),
    (fn.normalized_email, "ά@x.test", "α@x.test"),
])
def test_values_read_from_text(spark, function, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(function("t")).first()[0] == value


def test_versions_start_on_the_utc_day(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        changes = spark.createDataFrame([("p", "n", "c", None, D("1.00"), 1)],
                                        "product_id string, product_name string, category string, subcategory string, unit_price decimal(10,2), stock_quantity int")
        changes = changes.withColumn("changed_at", F.timestamp_seconds(F.lit(1704139200)))  # 2024-01-01 20:00 UTC
        assert dimensions.scd2_versions(changes).first()["effective_start_date"] == DAY(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merging_days_in_batches_gives_the_same_versions(spark, workdir):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    changes = spark.createDataFrame(
        [("p", at(1), "a", "c", None, D("1.00"), 1), ("q", at(1), "b", "c", None, D("5.00"), 0), ("p", at(2), "a", "c", None, D("1.00"), 9),
         ("p", at(3), "a", "c", None, D("2.00"), 1), ("p", at(3, 5), "a", "c", None, D("3.00"), 1), ("p", at(5), "a", "c", None, D("1.00"), 1),
         ("o", at(5), "z", "c", "s", None, None)],
        "product_id string, changed_at timestamp, product_name string, category string, subcategory string, unit_price decimal(10,2), stock_quantity int")
    versions = sorted(tuple(r)[1:] for r in dimensions.scd2_merge(changes).collect())
    for days in (1, 2, 9):
        merged = merge_product_changes(spark, changes, f"{workdir}/{days}", days).collect()
        assert sorted(tuple(r)[1:] for r in merged) == versions
        assert [(r["product_key"], r["product_id"], r["effective_start_date"].day) for r in sorted(merged)] == [
            (1, "p", 1), (2, "q", 1), (3, "p", 3), (4, "o", 5), (5, "p", 5)]
