"""Merged customers, nested orders, review words and reorder chances; all rows are made up."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from martlake import jobs
from martlake.operators import catalog, documents, identity, reorders
from martlake.schemas import PRODUCT_DOCS
from tests.conftest import data_dir

DAY = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merged_customers_take_first_known_values(spark):
    ranked = spark.createDataFrame(
        [("C1", None, "Rao", "a@x", "123", " Goa", "2024-02-30", 1), ("C2", "Asha", "Roy", "b@x", "9876543210", None, "2024-01-05", 2),
         ("C2", "Usha", None, None, None, "Pune", None, 3), ("C3", None, None, None, None, None, None, 4)],
        "customer_id string, first_name string, last_name string, email string, phone string, city string, registration_date string, seq long")
    clusters = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4)], "seq long, cluster_id long")
    persons = identity.person_ids(ranked, clusters)
    assert rows(persons) == [("C1", 1), ("C2", 1), ("C3", 4)]
    assert rows(identity.merged_customers(ranked, persons)) == [
        (1, 2, "Asha", "Rao", "a@x", "+91-9876543210", " Goa", DAY(2024, 1, 5)), (4, 1, None, None, None, None, None, None)]


def test_sales_of_persons_recover_lines_of_removed_customers(spark):
    sales = spark.createDataFrame(
        [("T1", "C1", "P1", "2", "5.00", "2024-01-01", None, "f", 1), ("T2", "C2", "P1", "1", "5.00", "2024-01-02", None, "f", 2),
         ("T2", "C2", "P1", "1", "5.00", "2024-01-02", None, "f", 3), ("T3", "C9", "P1", "1", "5.00", "2024-01-02", None, "f", 4),
         ("T4", "C2", "P9", "1", "5.00", "2024-01-02", None, "f", 5)],
        "transaction_id string, customer_id string, product_id string, quantity string, unit_price string, transaction_date string, "
        "status string, source_file string, line_number int")
    persons = spark.createDataFrame([("C1", 1), ("C2", 1)], "source_customer_id string, person_id long")
    products = spark.createDataFrame([("P1", 1)], "source_product_id string, product_id long")
    loaded = spark.createDataFrame([("C1", 7)], "source_customer_id string, customer_id long")
    assert rows(identity.sales_of_persons(sales, persons, products, loaded)) == [(1, 2, D("15.00"), 1, D("5.00"))]


def test_merged_customers_account_for_every_loaded_line(spark):
    lines = jobs.etl_sales(spark, data_dir()).agg(F.count("*"), F.sum("subtotal")).first()
    merged = jobs.merge_duplicate_customers(spark, data_dir())
    assert tuple(merged.selectExpr("sum(lines - recovered_lines)", "sum(revenue - recovered_revenue)").first()) == tuple(lines)
    persons = jobs.customer_identity_clusters(spark, data_dir()).select("cluster_id").distinct()
    assert merged.count() == persons.count() == merged.select("person_id").distinct().count()


def test_order_documents(spark):
    orders = spark.createDataFrame([(1, "T1", 5, DAY(2024, 1, 1), "Completed", D("9.00"))],
                                   "order_id long, transaction_id string, customer_id long, order_date date, status string, total_amount decimal(14,2)")
    items = spark.createDataFrame([(3, 1, 8, 1, D("4.00"), D("4.00")), (2, 1, 9, 1, D("3.00"), D("3.00")), (1, 1, 8, 1, D("2.00"), D("2.00"))],
                                  "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), subtotal decimal(12,2)")
    customers = spark.createDataFrame([(5, "É \"x\"", " y", "e", "1", None)], "customer_id long, first_name string, last_name string, email string, phone string, city string")
    products = spark.createDataFrame([(8, "Mug", "Home"), (9, "Pen", "Office")], "product_id long, product_name string, category string")
    document = documents.order_documents(orders, items, customers, products).first()
    assert tuple(document["customer"]) == (5, "É \"x\"", " y", "e", None)
    assert [tuple(i) for i in document["items"]] == [
        (8, "Mug", "Home", 1, D("2.00"), D("2.00")), (9, "Pen", "Office", 1, D("3.00"), D("3.00")), (8, "Mug", "Home", 1, D("4.00"), D("4.00"))]


def test_written_order_documents_read_back_whole(spark):
    load = jobs.cleaning_load(spark, data_dir())
    written = jobs.order_documents(spark, data_dir())
    kept = documents.order_documents(load.orders, load.order_items, load.customers, load.products)
    assert written.exceptAll(kept).isEmpty() and written.count() == load.orders.count()
    assert written.agg(F.sum(F.size("items"))).first()[0] == load.order_items.count()


def test_review_word_ratings(spark):
    now = dt.datetime(2024, 1, 1)
    review = lambda rating, comment: ("u", "u", rating, comment, now)
    product = lambda key, category, reviews: (key, key, category, None, None, None, {}, reviews, [], None, now, now)
    docs = spark.createDataFrame([
        product("a", "Home", [review(5, "Très bon, TRÈS 2x"), review(2, "Don't"), review(None, "bon"), review(1, "😀 5"), review(4, None)]),
        product("b", "Home", [review(4, "bon")]), product("c", "Toys", None)], PRODUCT_DOCS)
    assert rows(catalog.review_word_ratings(docs)) == [
        ("Home", "bon", 2, 4.5, 3.0), ("Home", "don", 1, 2.0, 3.0), ("Home", "t", 1, 2.0, 3.0), ("Home", "très", 1, 5.0, 3.0),
        ("Home", "x", 1, 5.0, 3.0)]


def test_reorder_likelihood(spark):
    start, until = DAY(2022, 1, 1), DAY(2023, 12, 1)
    # Customers below 100 order every month or so, the others once in two years.
    regular = [(c, start + dt.timedelta(days=30 * k + c % 30)) for c in range(100) for k in range(26)]
    rare = [(c, start + dt.timedelta(days=(c * 37) % 800)) for c in range(100, 400)]
    orders = spark.createDataFrame(regular + rare, "customer_id long, order_date date")
    found = {r["customer_id"]: r for r in reorders.reorder_likelihood(orders, as_of=until).collect()}
    assert set(found) == {c for c, day in regular + rare if day <= until}
    assert all(found[c]["ordered_again"] and found[c]["probability"] > 0.9 for c in range(100))
    assert all(not r["ordered_again"] and r["probability"] < 0.1 for c, r in found.items() if c >= 100)
    # Later orders change what happened, not what was predicted.
    known = {r["customer_id"]: r for r in reorders.reorder_likelihood(orders.where(F.col("order_date") <= until), as_of=until).collect()}
    assert {c: r["probability"] for c, r in known.items()} == {c: r["probability"] for c, r in found.items()}
    assert not any(r["ordered_again"] for r in known.values())


def test_reorder_likelihood_with_little_to_learn_from(spark):
    one = spark.createDataFrame([(1, DAY(2024, 1, 1)), (1, DAY(2024, 6, 1))], "customer_id long, order_date date")
    found = reorders.reorder_likelihood(one).first()
    assert found["orders"] == 1 and found["ordered_again"] and 0 < found["probability"] < 1
    assert reorders.reorder_likelihood(one.limit(0)).isEmpty()
