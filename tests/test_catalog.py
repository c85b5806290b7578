import datetime as dt
from decimal import Decimal

from martlake.operators import catalog
from martlake.schemas import NEW_REVIEWS, PRODUCT_DOCS

T0 = dt.datetime(2024, 1, 1)


def rv(user, rating, day):
    return (user, user.lower(), rating, "ok", dt.datetime(2024, 1, day))


def docs(spark):
    rows = [
        ("A", "Phone", "Electronics", None, Decimal("49999.99"), 3, {"brand": "Acme"}, [rv("U1", 4, 3), rv("U2", 4, 1), rv("U3", 5, 2), rv("U4", 4, 9), rv("U5", 4, 8), rv("U6", 4, 7), rv("U7", 4, 6), rv("U8", None, 5)], ["t"], 12, T0, T0),
        ("B", "Cable", "Electronics", None, Decimal("50000.00"), 1, {"brand": "Acme", "color": "red"}, [], [], None, T0, T0),
        ("C", "Shoe", "Fashion", None, None, None, {}, None, [], None, T0, T0),
        ("D", "Mug", "Home", None, Decimal("3.00"), 2, {"brand": "Bolt"}, [rv("U1", 3, 1), rv("U2", 5, 1)], [], None, T0, T0),
    ]
    return spark.createDataFrame(rows, PRODUCT_DOCS)


def test_filter_and_ratings(spark):
    d = docs(spark)
    assert [r["product_id"] for r in catalog.catalog_filter(d).collect()] == ["A"]
    got = {r["product_id"]: r["avg_rating"] for r in catalog.catalog_avg_rating(d).collect()}
    # A: ratings 4,4,5,4,4,4,4 (one NULL skipped) -> 4.142857 -> 4.14; D: exactly 4.0
    assert got == {"A": 4.14, "D": 4.0}


def test_half_even_rounding(spark):
    rows = [("E", "x", "c", None, Decimal("1.00"), 1, {}, [rv("U1", 4, 1)] * 7 + [rv("U2", 5, 1)], [], None, T0, T0)]
    d = spark.createDataFrame(rows, PRODUCT_DOCS)
    assert catalog.catalog_avg_rating(d).first()["avg_rating"] == 4.12  # mean 4.125


def test_append_and_last(spark):
    d = docs(spark)
    new = spark.createDataFrame([
        (2, "C", "U9", "u9", 5, "late", dt.datetime(2024, 2, 2)),
        (1, "C", "U8", "u8", None, "early", dt.datetime(2024, 2, 2)),
        (1, "C", "U8", "u8", None, "early", dt.datetime(2024, 2, 2)),   # exact repeat
        (3, "A", "U7", "u7", 1, "newest", dt.datetime(2023, 1, 1)),     # older than existing ones, still appended last
        (4, "Z", "U1", "u1", 5, "unknown product", dt.datetime(2024, 1, 1)),
    ], NEW_REVIEWS)
    out = {r["product_id"]: r for r in catalog.append_reviews(d, new).collect()}
    assert [x["user_id"] for x in out["C"]["reviews"]] == ["U8", "U9"]
    assert len(out["A"]["reviews"]) == 9 and out["A"]["reviews"][-1]["comment"] == "newest"
    assert out["B"]["reviews"] == [] and out["D"]["reviews"][0]["user_id"] == "U1"
    last = {r["product_id"]: r["last_reviews"] for r in catalog.last_reviews(catalog.append_reviews(d, new), 1).collect()}
    assert last["A"][0]["comment"] == "newest" and last["B"] == [] and len(last["C"]) == 1
    none = {r["product_id"]: r["last_reviews"] for r in catalog.last_reviews(d, 2).collect()}
    assert none["C"] == [] and [x["user_id"] for x in none["D"]] == ["U1", "U2"]


def test_summaries(spark):
    d = docs(spark)
    prices = {r["category"]: (r["avg_price"], r["product_count"]) for r in catalog.category_prices(d).collect()}
    # Electronics: mean 49999.995 rounds half-even to 50000.00
    assert prices == {"Electronics": (50000.0, 2), "Fashion": (None, 1), "Home": (3.0, 1)}
    brands = {r["brand"]: r for r in catalog.brand_summary(d).collect()}
    assert brands["Acme"]["products"] == 2 and brands["Acme"]["reviews"] == 8
    assert brands[None]["products"] == 1 and brands[None]["avg_rating"] is None
    keys = {r["spec_key"]: (r["documents"], r["distinct_values"], r["categories"]) for r in catalog.spec_keys(d).collect()}
    assert keys == {"brand": (3, 2, 2), "color": (1, 1, 1)}
    imp = {r["product_id"]: r for r in catalog.catalog_import(d).collect()}
    assert imp["C"]["review_count"] == 0 and imp["A"]["rated_reviews"] == 7 and imp["B"]["spec_count"] == 2
