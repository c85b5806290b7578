"""Planning reports and missing values against results worked out by hand; all rows are made up."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from martlake.operators import cleaning, planning

DAY = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stock_cover(spark):
    products = spark.createDataFrame([(1, "a", 30), (2, "b", -4), (3, "c", 5)], "product_id long, product_name string, stock_quantity int")
    lines = spark.createDataFrame(
        [(1, DAY(2024, 1, 31), 5), (1, DAY(2024, 1, 2), 1), (1, DAY(2024, 1, 1), 100), (2, DAY(2024, 1, 20), 2)],
        "product_id long, order_date date, quantity int")
    assert rows(planning.stock_cover(products, lines)) == [(1, "a", 30, 6, 150.0), (2, "b", -4, 2, -60.0), (3, "c", 5, 0, None)]
    assert planning.stock_cover(products, lines.limit(0)).filter("units_sold = 0 AND days_left IS NULL").count() == 3


def test_cross_sell_suggestions(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, "z")], "customer_id long, source_product_id string")
    pairs = spark.createDataFrame(
        [("a", "b", 9), ("a", "c", 3), ("b", "c", 4), ("a", "d", 7), ("b", "e", 5)], "product_a string, product_b string, orders_together long")
    # The first customer has a and b: c scores 3 + 4 and ties with d, and e comes third.
    assert rows(planning.cross_sell_suggestions(lines, pairs, k=2)) == [(1, 1, "c", 7), (1, 2, "d", 7), (2, 1, "b", 4), (2, 2, "a", 3)]


def test_cross_sell_suggestions_of_many_cells_shuffle_no_scores(spark, monkeypatch):
    monkeypatch.setattr(planning, "BOUGHT_PER_CELL", 60, raising=False)
    monkeypatch.setattr(planning, "PARTNERS_PER_CELL", 40, raising=False)
    rng = random.Random(3)
    names = [f"p{n}" for n in range(24)] + ["É", "字"]
    bought = {(rng.randint(1, 60), rng.choice(names)) for _ in range(250)}
    pairs = [(a, b, rng.randint(3, 6)) for a in names for b in names if a < b and rng.random() < 0.3]
    expected = set()
    for customer in {c for c, _ in bought}:
        own, scores = {p for c, p in bought if c == customer}, Counter()
        for a, b, n in pairs:
            scores.update({b: n} if a in own and b not in own else {a: n} if b in own and a not in own else {})
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0].encode()))[:3]
        expected |= {(customer, rank + 1, *s) for rank, s in enumerate(best)}
    found = planning.cross_sell_suggestions(
        spark.createDataFrame(sorted(bought), "customer_id long, source_product_id string"),
        spark.createDataFrame(pairs, "product_a string, product_b string, orders_together long"), k=3)
    assert set(map(tuple, found.collect())) == expected
    assert "sum(orders_together" not in found._jdf.queryExecution().executedPlan().toString()


def test_region_brand_trend(spark):
    facts = spark.createDataFrame(
        [(20231231, 1, 1, 2, D("10.00")), (20240105, 1, 1, 1, D("4.00")), (20240301, 1, 1, 1, D("1.00")), (20240301, 2, 2, 1, D("6.00"))],
        "date_key int, customer_key long, product_key long, quantity_sold int, total_amount decimal(12,2)")
    customers = spark.createDataFrame([(1, "Goa"), (2, None)], "customer_key long, state string")
    versions = spark.createDataFrame([(1, "p"), (2, "q")], "product_key long, product_id string")
    docs = spark.createDataFrame([("p", {"brand": "Acme"})], "product_id string, specifications map<string,string>")
    assert rows(planning.region_brand_trend(facts, customers, versions, docs)) == [
        (DAY(2023, 12, 1), "Goa", "Acme", 2, D("10.00"), None), (DAY(2024, 1, 1), "Goa", "Acme", 1, D("4.00"), D("-6.00")),
        (DAY(2024, 3, 1), "Goa", "Acme", 1, D("1.00"), None), (DAY(2024, 3, 1), None, None, 1, D("6.00"), None)]


def test_product_source_comparison(spark):
    products = spark.createDataFrame([(1, D("5.00"), "Toys"), (2, D("1.00"), "Books")], "product_id long, price decimal(10,2), category string")
    key_map = spark.createDataFrame([("p", 1), ("q", 2)], "source_product_id string, product_id long")
    docs = spark.createDataFrame([("p", D("5.00"), "TOYS"), ("r", None, "x")], "product_id string, price decimal(10,2), category string")
    versions = spark.createDataFrame(
        [("p", D("6.00"), "toys", True), ("q", D("9.00"), "books", False)],
        "product_id string, unit_price decimal(10,2), category string, is_current boolean")
    assert rows(planning.product_source_comparison(products, key_map, docs, versions)) == [
        ("p", True, True, True, D("5.00"), D("5.00"), D("6.00"), True, False),
        ("q", True, False, False, D("1.00"), None, None, False, False),
        ("r", False, True, False, None, None, None, False, False)]


def test_missing_value_tokens(spark):
    raw = spark.createDataFrame(
        [("p1", "NA", " NA", None, "n/a", "f", 1), ("p2", "", "Na", "1", " ", "f", 2)],
        "product_id string, product_name string, category string, price string, stock_quantity string, source_file string, line_number int")
    assert rows(cleaning.missing_value_tokens(raw, "products")) == [
        ("products", "f", 1, "product_name", "NA"), ("products", "f", 1, "stock_quantity", "n/a"), ("products", "f", 2, "product_name", "")]
    clean = cleaning.normalize_nulls(raw)
    assert clean.count() == 2 and cleaning.missing_value_tokens(clean, "products").isEmpty()
    assert clean.filter(F.col("category") == " NA").count() == 1
