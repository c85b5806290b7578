import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.operators import dimensions as dims
from martlake.operators import olap
from martlake.plans.warehouse import UnresolvedFactKeys, load_warehouse
from martlake.schemas import CUSTOMER_CHANGES, PRODUCT_CHANGES, STORED_CUSTOMERS
from martlake.sources.versions import latest_version

D = dt.datetime


def changes(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_CHANGES)


def test_scd2_versions(spark):
    p = Decimal("10.00")
    rows = [
        ("A", D(2023, 1, 1), "Lamp", "Home", "Desk", p, 5),
        ("A", D(2023, 2, 1), "Lamp", "Home", "Desk", p, 5),            # no change
        ("A", D(2023, 3, 1, 9), "Lamp", "Home", "Desk", Decimal("12.00"), 5),
        ("A", D(2023, 3, 1, 18), "Lamp", "Home", None, Decimal("12.00"), 5),  # same day, later wins; change to NULL
        ("A", D(2023, 3, 1, 18), "Lamp", "Home", None, Decimal("12.00"), 5),  # exact repeat
        ("A", D(2023, 4, 1), "Lamp", "Home", None, Decimal("12.00"), 0),     # stock out
        ("B", D(2023, 1, 1), "Pen", "Office", None, p, 1),
        ("B", D(2023, 5, 1), "Pen", "Office", None, Decimal("9.00"), 1),
        ("B", D(2023, 5, 1), "Pen", "Office", None, Decimal("11.00"), 1),    # tie at one instant: greatest price
    ]
    dim = dims.scd2_merge(changes(spark, rows)).orderBy("product_key").collect()
    got = [(r["product_key"], r["product_id"], r["subcategory"], r["unit_price"], r["stock_status"],
            r["effective_start_date"], r["effective_end_date"], r["is_current"]) for r in dim]
    assert got == [
        (1, "A", "Desk", p, "In Stock", dt.date(2023, 1, 1), dt.date(2023, 3, 1), False),
        (2, "A", None, Decimal("12.00"), "In Stock", dt.date(2023, 3, 1), dt.date(2023, 4, 1), False),
        (3, "A", None, Decimal("12.00"), "Out of Stock", dt.date(2023, 4, 1), None, True),
        (4, "B", None, p, "In Stock", dt.date(2023, 1, 1), dt.date(2023, 5, 1), False),
        (5, "B", None, Decimal("11.00"), "In Stock", dt.date(2023, 5, 1), None, True),
    ]


def test_point_in_time(spark):
    rows = [("A", D(2023, 1, 1), "Lamp", "Home", None, Decimal("1.00"), 1),
            ("A", D(2023, 3, 1), "Lamp", "Home", None, Decimal("2.00"), 1)]
    dim = dims.scd2_merge(changes(spark, rows))
    items = spark.createDataFrame(
        [(1, "A", dt.date(2022, 12, 31)), (2, "A", dt.date(2023, 2, 28)), (3, "A", dt.date(2023, 3, 1)), (4, "Z", dt.date(2023, 3, 1))],
        "order_item_id int, source_product_id string, order_date date",
    )
    got = {r["order_item_id"]: r["version_key"] for r in dims.link_versions(items, dim).collect()}
    assert got == {1: None, 2: 1, 3: 2, 4: None}


def test_many_versions_of_a_product_against_a_plain_search(spark):
    rng = random.Random(5)
    first = dt.date(2023, 1, 1)
    feed = [(p, D(2023, 1, 1) + dt.timedelta(days=day), p, "Home", None, Decimal(rng.randint(1, 4)), 1)
            for p in "AB" for day in sorted(rng.sample(range(800), 200))]
    dim = dims.scd2_merge(changes(spark, feed))
    rows = [(k, rng.choice("ABC"), first + dt.timedelta(days=rng.randint(-20, 900))) for k in range(600)]
    items = spark.createDataFrame(rows, "order_item_id int, source_product_id string, order_date date")
    versions = dim.collect()
    expected = {k: next((v["product_key"] for v in versions if v["product_id"] == p and v["effective_start_date"] <= day
                         and (v["effective_end_date"] is None or day < v["effective_end_date"])), None) for k, p, day in rows}
    found = dims.link_versions(items, dim).collect()
    assert len(found) == 600 and {r["order_item_id"]: r["version_key"] for r in found} == expected


def test_customer_dimension(spark):
    # Made-up customers; C2 and C10 are the same person.
    customers = spark.createDataFrame([
        (7, "Ana", "Lima", "a@x.test", None, "Pune", dt.date(2023, 5, 6)), (8, "Bo", "Chen", "b@x.test", None, "pune", None),
    ], STORED_CUSTOMERS)
    keys = spark.createDataFrame([("C2", 7), ("C10", 7)], "source_customer_id string, customer_id long")
    dim = dims.build_dim_customer(customers, keys, spark.createDataFrame([("Pune", "MH")], "city string, state string"))
    assert sorted(map(tuple, dim.collect())) == [
        (7, "C10", "Ana Lima", "a@x.test", "Pune", "MH", None, 20230506), (8, None, "Bo Chen", "b@x.test", "pune", None, None, None)]


def test_monthly_and_quarterly_sales(spark):
    sales = [(20231231, 1, "9.00", 9), (20240101, 1, "1.50", 1), (20240131, 2, "2.00", 2), (20240331, 3, "4.00", 3), (20240401, 1, "8.00", 4)]
    fact = spark.createDataFrame([(d, p, Decimal(a), q) for d, p, a, q in sales],
                                 "date_key int, product_key long, total_amount decimal(12,2), quantity_sold int")
    calendar = dims.build_dim_date(spark.createDataFrame([(dt.date(2023, 12, 1),), (dt.date(2024, 4, 30),)], "order_date date"))
    assert [tuple(r) for r in olap.monthly_drilldown(fact, calendar).collect()] == [
        (2024, "Q1", 1, "January", Decimal("3.50"), 3), (2024, "Q1", 3, "March", Decimal("4.00"), 3), (2024, "Q2", 4, "April", Decimal("8.00"), 4)]
    products = spark.createDataFrame([(1, "Home", True), (2, "Toys", True), (3, "Home", False)], "product_key long, category string, is_current boolean")
    found = olap.quarter_category_revenue(fact, calendar, products).collect()
    assert sorted(tuple(r) for r in found) == [("Home", Decimal("1.50"), 1), ("Toys", Decimal("2.00"), 2)]


def test_scd1_change_to_null_and_idempotent(spark):
    # Customers and addresses below are made up for the test.
    base = spark.createDataFrame(
        [(1, "C1", "A B", "a@x.test", "Pune", "MH", None, 20230101), (2, "C2", "C D", "c@x.test", "Goa", "GA", None, None)],
        "customer_key long, customer_id string, customer_name string, email string, city string, state string, "
        "customer_segment string, registration_date_key int",
    )
    ch = spark.createDataFrame([
        ("C1", D(2024, 1, 1), "A", "B", "a@x.test", None, "Goa", "VIP"),
        ("C1", D(2024, 2, 1), "A", "New", "a2@x.test", None, None, None),
        ("C9", D(2024, 2, 1), "Z", "Z", "z@x.test", None, "Goa", "New"),
    ], CUSTOMER_CHANGES)
    cities = spark.createDataFrame([("Goa", "GA"), ("Pune", "MH")], "city string, state string")
    once = dims.scd1_merge(base, ch, cities)
    rows = {r["customer_key"]: r for r in once.collect()}
    assert rows[1]["customer_name"] == "A New" and rows[1]["city"] is None and rows[1]["state"] is None
    assert rows[1]["customer_segment"] is None and rows[2]["city"] == "Goa"
    twice = dims.scd1_merge(once, ch, cities)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_dim_date_contiguous(spark):
    orders = spark.createDataFrame([(dt.date(2024, 2, 27),), (dt.date(2024, 3, 2),)], "order_date date")
    rows = dims.build_dim_date(orders).orderBy("date_key").collect()
    assert [r["date_key"] for r in rows] == [20240227, 20240228, 20240229, 20240301, 20240302]
    assert rows[2]["day_of_week"] == "Thursday" and rows[3]["month_name"] == "March" and rows[3]["quarter"] == "Q1"
    assert [r["is_weekend"] for r in rows] == [False, False, False, False, True]


def test_rollup_null_city_is_not_a_subtotal(spark):
    fact = spark.createDataFrame([(1, Decimal("5.00"), 1), (2, Decimal("7.00"), 1)], "customer_key long, total_amount decimal(12,2), quantity_sold int")
    dim = spark.createDataFrame([(1, "GA", None), (2, "GA", "Goa")], "customer_key long, state string, city string")
    got = {(r["level"], r["state"], r["city"]): r["total_sales"] for r in olap.rollup_geography(fact, dim).collect()}
    assert got == {("city", "GA", None): Decimal("5.00"), ("city", "GA", "Goa"): Decimal("7.00"),
                   ("state", "GA", None): Decimal("12.00"), ("all", None, None): Decimal("12.00")}


def test_segments_bounds_and_top_products(spark):
    fact = spark.createDataFrame(
        [(1, 1, Decimal("50000.00"), 1), (2, 2, Decimal("50000.01"), 1), (3, 3, Decimal("19999.99"), 1), (4, 3, Decimal("20000.00"), 2)],
        "customer_key long, product_key long, total_amount decimal(12,2), quantity_sold int",
    )
    seg = {r["customer_segment"]: (r["customer_count"], r["total_revenue"]) for r in olap.customer_value_segments(fact).collect()}
    assert seg == {"High Value": (1, Decimal("50000.01")), "Medium Value": (2, Decimal("70000.00")), "Low Value": (1, Decimal("19999.99"))}
    dim = spark.createDataFrame([(k, f"p{k}", "c") for k in (1, 2, 3)], "product_key long, product_name string, category string")
    top = olap.top_products(fact, dim, k=2).collect()
    # revenues: key 2 50000.01, key 1 50000.00, key 3 39999.99 of 139999.99 in all
    assert [r["product_key"] for r in top] == [2, 1]
    assert top[0]["revenue_percentage"] == Decimal("35.71")
    zero = fact.withColumn("total_amount", F.lit(0).cast("decimal(12,2)"))
    assert olap.top_products(zero, dim).first()["revenue_percentage"] is None


def test_incremental_load_equals_full_build(spark):
    from martlake import jobs
    from tests.conftest import data_dir

    cols = ["order_id", "date_key", "product_key", "customer_key", "quantity_sold", "unit_price", "total_amount"]
    inc = jobs.fact_incremental_load(spark, data_dir(), batches=3)
    full = jobs.build_fact_sales(spark, data_dir())
    assert inc.select("sale_key").distinct().count() == inc.count()
    assert sorted(inc.select(cols).collect()) == sorted(full.select(cols).collect())


def test_star_slice_joins_only_named_dimensions(spark):
    fact = spark.createDataFrame(
        [(20240106, 1, "T1", Decimal("5.00"), 1), (20240108, 1, "T2", Decimal("7.00"), 2), (20240106, 2, "T1", Decimal("1.00"), 3)],
        "date_key int, product_key long, order_id string, total_amount decimal(12,2), quantity_sold int",
    )
    dd = spark.createDataFrame([(20240106, "Saturday", True), (20240108, "Monday", False)], "date_key int, day_of_week string, is_weekend boolean")
    dp = spark.createDataFrame([(1, "Home"), (2, "Toys")], "product_key long, category string")
    out = olap.star_slice(fact, {"date": (dd, "date_key"), "product": (dp, "product_key")}, ["is_weekend", "category"],
                          where=F.col("category") == "Home").collect()
    got = {(r["is_weekend"], r["category"]): (r["total_sales"], r["total_quantity"], r["orders"]) for r in out}
    assert got == {(True, "Home"): (Decimal("5.00"), 1, 1), (False, "Home"): (Decimal("7.00"), 2, 1)}


def test_second_load_changes_nothing_and_writes_no_facts(spark):
    from martlake import jobs
    from tests.conftest import data_dir

    built = {r["table_name"]: r["row_count"] for r in jobs.warehouse_build(spark, data_dir()).collect()}
    again = jobs.warehouse_rerun(spark, data_dir()).collect()
    assert {r["table_name"]: r["rows_first"] for r in again} == built
    assert all(r["rows_second"] == r["rows_first"] and r["changed_rows"] == 0 for r in again)
    first = jobs.warehouse(spark, data_dir())
    latest = latest_version(spark, first.root)
    assert latest.run == "second" and latest.tables == first.version.tables
    assert len(os.listdir(f"{first.root}/fact_sales")) == 1


def warehouse_inputs(spark, sales):
    """Tables to load a warehouse from: one customer, two products and ``sales`` (made up for the test)."""
    schema = ("order_item_id long, transaction_id string, source_product_id string, order_date date, quantity int, "
              "unit_price decimal(10,2)")
    lines = spark.createDataFrame(sales, schema).withColumns({"customer_id": F.lit(7).cast("long"), "status": F.lit("Completed")})
    customers = spark.createDataFrame([(7, "A", "B", "a@x.test", None, "Pune", None)], STORED_CUSTOMERS)
    feed = [(p, D(2023, 1, 1), p, "Home", None, Decimal("2.00"), 1) for p in "AB"]
    return [lines, customers, spark.createDataFrame([("C7", 7)], "source_customer_id string, customer_id long"), lines,
            changes(spark, feed), spark.createDataFrame([], CUSTOMER_CHANGES),
            spark.createDataFrame([("Pune", "MH")], "city string, state string")]


def test_a_later_load_writes_only_months_with_new_sales(spark, workdir):
    price = Decimal("2.00")
    january = [(1, "T1", "A", dt.date(2024, 1, 5), 1, price), (2, "T1", "A", dt.date(2024, 1, 5), 1, price)]
    first = load_warehouse(spark, *warehouse_inputs(spark, january), workdir)
    february = [(3, "T2", "B", dt.date(2024, 2, 1), 3, price)]
    second = load_warehouse(spark, *warehouse_inputs(spark, january + february), workdir, run="second")
    assert sorted(r["sale_key"] for r in second.fact_sales.collect()) == [1, 2, 3] and first.fact_sales.count() == 2
    assert [f for f in second.version.tables["fact_sales"].folders if "second" in f] == ["fact_sales/run=second-on-1/sale_month=202402"]
    assert "dim_product/run=first-on-0" in second.version.tables["dim_product"].folders
    third = load_warehouse(spark, *warehouse_inputs(spark, february + january), workdir, run="third")
    assert third.version.tables == second.version.tables


def test_facts_without_a_dimension_row_stop_the_load(spark, workdir):
    inputs = warehouse_inputs(spark, [(1, "T1", "A", dt.date(2024, 1, 5), 1, Decimal("2.00"))])
    inputs[3] = inputs[3].withColumn("customer_id", F.lit(8).cast("long"))
    with pytest.raises(UnresolvedFactKeys, match="1 facts"):
        load_warehouse(spark, *inputs, workdir)
    assert latest_version(spark, workdir).number == 0


def test_table_changes_counts_copies_and_equal_nulls(spark):
    from martlake.plans.warehouse import table_changes

    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "k int, v string")
    assert tuple(table_changes("t", a, b).first()) == ("t", 3, 3, 2)
    assert tuple(table_changes("t", a.limit(0), b.limit(0)).first()) == ("t", 0, 0, 0)
