"""The cleaning load on small hand-built exports (names and addresses are made up for the tests)."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martlake import jobs
from martlake.operators import keys
from martlake.operators.constraints import check_constraints
from martlake.operators.loads import load_sales
from martlake.plans import etl
from martlake.plans.etl import LoadStopped, load_parents, run_cleaning_load
from martlake.schemas import RAW_CUSTOMERS, RAW_PRODUCTS, RAW_SALES, STORED_CUSTOMERS
from martlake.sources import versions
from martlake.sources.sinks import is_committed
from martlake.sources.versions import latest_version

TS = dt.datetime(2024, 1, 10, 8, 0)


def customers(spark):
    rows = [
        ("C1", "Ana", "Lima", "ana@x.test", "9876543210", "Pune", "2023-01-05", "c1.csv", 1),
        ("C2", "Bo", "Chen", None, "+91-9876543211", "Goa", "5/6/2023", "c1.csv", 2),
        ("C3", "Cy", "Diaz", None, "09876543212", "Goa", "bad", "c1.csv", 3),
        ("C4", "Di", "Eko", "DI@x.test", "123", "Goa ", None, "c1.csv", 4),
        ("C5", "Ed", "Fox", "di@x.test", "9.876543213E9", None, "2023-02-30", "c1.csv", 5),
        ("C1", "Ana", "Lima", "ana@x.test", "9876543210", "Pune", "2023-01-05", "c2.csv", 1),
        ("C6", "Fa", "Gul", "fa@x.test", None, "Pune", "2023-03-01", "c2.csv", 2),
        ("C1", "Ana", "Lima", "ana.other@x.test", None, "Pune", None, "c2.csv", 3),
        ("C7", "Gi", "Hu", "Stored@X.test", None, None, None, "c2.csv", 4),
        ("C8", "Hé", "Io", None, None, None, None, "c2.csv", 5),
    ]
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def stored(spark):
    return spark.createDataFrame([(40, "St", "Ored", "stored@x.test", None, None, None)], STORED_CUSTOMERS)


def products(spark):
    rows = [
        ("P1", "Phone", "ELECTRONICS", "100", "5", "p.csv", 1),
        ("P2", "Shirt", "t-shirts & tops", None, "many", "p.csv", 2),
        ("P2", "Shirt", "t-shirts & tops", "20.00", "3", "p.csv", 3),
        ("P3", "Lamp", None, "10", "1", "p.csv", 4),
        ("P4", "Pen", "office", " 2.005", "12.0", "p.csv", 5),
        ("P5", "Cup", "home", "free", None, "p.csv", 6),
    ]
    return spark.createDataFrame(rows, RAW_PRODUCTS)


def sales(spark):
    rows = [
        ("T2", "C1", "P1", "1", "100", "2024-01-02", "Completed", TS, "s1.csv", 1),
        ("T2", "C1", "P1", "1.0", "100.00", "2024-01-02", "Completed", TS, "s1.csv", 2),
        ("T1", "C6", "P4", "2", "2.01", "04/01/2024", "cancelled", TS, "s1.csv", 3),
        ("T1", "C4", "P1", "1", "99.5", "2024-01-07", "Pending", TS, "s1.csv", 4),
        ("T3", "C2", "P1", "1", "100", "bad date", "Completed", TS, "s1.csv", 5),
        ("T4", "C1", "P9", "1", "100", "2024-01-02", "Completed", TS, "s1.csv", 6),
        ("T5", "C1", "P1", "1.5", "100", "2024-01-02", "Completed", TS, "s2.csv", 1),
        ("T5", "C1", "P1", "1", "NA", "2024-01-02", "Completed", TS, "s2.csv", 2),
        (None, "C1", "P1", "1", "100", "2024-01-02", "Completed", TS, "s2.csv", 3),
        ("T6", "C7", "P1", "-1", "100", "2024-01-03", None, TS, "s2.csv", 4),
        ("T3", "C2", "P1", "1", "100", "bad date", "Completed", TS, "s2.csv", 5),
    ]
    return spark.createDataFrame(rows, RAW_SALES)


@pytest.fixture(scope="module")
def load(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("load"))
    return run_cleaning_load(spark, customers(spark), products(spark), sales(spark), stored(spark), root + "/load")


def test_customers(load):
    rows = {r["customer_id"]: r for r in load.customers.collect()}
    # stored 40; new in file order: ana (41), DI (42), fa (43), ana.other (44)
    assert sorted(rows) == [40, 41, 42, 43, 44]
    assert rows[41]["phone"] == "+91-9876543210" and rows[41]["registration_date"] == dt.date(2023, 1, 5)
    assert rows[42]["email"] == "DI@x.test" and rows[42]["phone"] is None and rows[42]["city"] == "Goa "
    kmap = {r["source_customer_id"]: r["customer_id"] for r in load.customer_key_map.collect()}
    # C1's last surviving row (ana.other) wins; C5 (di@ variant) and C7 (stored variant) map to existing keys.
    assert kmap == {"C1": 44, "C4": 42, "C5": 42, "C6": 43, "C7": 40}


def test_products(load):
    rows = {r["product_id"]: r for r in load.products.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["category"] == "Electronics" and rows[1]["price"] == Decimal("100.00")
    assert rows[2]["category"] == "Office" and rows[2]["price"] == Decimal("2.01") and rows[2]["stock_quantity"] == 12
    kmap = {r["source_product_id"]: r["product_id"] for r in load.product_key_map.collect()}
    assert kmap == {"P1": 1, "P4": 2}


def test_report_and_reasons(load):
    rep = {r["source"]: r.asDict() for r in load.report.collect()}
    c, p, s = rep["customers"], rep["products"], rep["sales"]
    assert (c["records_read"], c["duplicates_removed"], c["records_dropped"], c["existing_matched"], c["records_loaded"]) == (10, 3, 1, 2, 4)
    # Kept rows whose date is missing or invalid: C4, C5 (later matched as existing), the second C1 row, C7.
    assert c["missing_filled"] == 4
    assert (p["records_read"], p["duplicates_removed"], p["records_dropped"], p["records_loaded"], p["missing_filled"]) == (6, 1, 3, 2, 2)
    assert (s["records_read"], s["duplicates_removed"], s["records_loaded"]) == (11, 2, 4)
    for r in rep.values():
        assert r["records_read"] == r["duplicates_removed"] + r["records_dropped"] + r["existing_matched"] + r["records_loaded"]
    assert c["success_rate"] == Decimal("40.00")
    outcomes = {(r["source"], r["source_file"], r["line_number"]): r["outcome"] for r in load.outcomes.collect()}
    assert outcomes[("sales", "s1.csv", 5)] == "orphan_record_missing_parent"  # orphan and bad date: orphan wins
    assert outcomes[("sales", "s1.csv", 2)] == "duplicate"  # 1 equals 1.0
    assert outcomes[("sales", "s2.csv", 1)] == "invalid_quantity"
    assert outcomes[("sales", "s2.csv", 2)] == "invalid_price"
    assert outcomes[("sales", "s2.csv", 3)] == "missing_transaction_id"
    assert outcomes[("products", "p.csv", 4)] == "missing_category"
    assert outcomes[("products", "p.csv", 6)] == "missing_price"


def test_orders_and_items(load):
    orders = {r["transaction_id"]: r for r in load.orders.collect()}
    assert [orders[t]["order_id"] for t in ("T1", "T2", "T6")] == [1, 2, 3]
    # T1: first kept line (s1.csv:3) decides customer and date; the later line disagrees.
    assert orders["T1"]["customer_id"] == 43 and orders["T1"]["order_date"] == dt.date(2024, 1, 4)
    assert orders["T1"]["total_amount"] == Decimal("103.52") and orders["T1"]["line_count"] == 2
    assert orders["T6"]["total_amount"] == Decimal("-100.00") and orders["T6"]["status"] == "Completed"
    items = load.sales_lines.orderBy("order_item_id").collect()
    assert [(i["transaction_id"], i["line_number"]) for i in items] == [("T1", 3), ("T1", 4), ("T2", 1), ("T6", 4)]
    assert [i["order_item_id"] for i in items] == [1, 2, 3, 4]
    assert sum(i["subtotal"] for i in items) == sum(o["total_amount"] for o in orders.values())


def test_second_load_appends(spark, load, workdir):
    files = lambda: {path for path in Path(load.root).rglob("*") if "_versions" not in path.parts}
    before, counts = files(), {name: getattr(load, name).count() for name in ("customers", "products", "order_items")}
    args = [customers(spark), products(spark), sales(spark), stored(spark), load.root]
    with pytest.raises(LoadStopped):
        run_cleaning_load(spark, *args, run="second", stop_after="report")
    assert latest_version(spark, load.root) == load.version  # nothing of a stopped run is visible
    again = run_cleaning_load(spark, *args, run="second")
    assert before < files()
    new = [path for path in files() - before if path.suffix == ".parquet" and path.parts[-3] in ("customers", "products", "order_items")]
    assert spark.read.parquet(*map(str, new)).count() == 6  # no customers, two products, four items
    assert {name: getattr(load, name).count() for name in counts} == counts  # the earlier version is still there
    rep = {r["source"]: r.asDict() for r in again.report.collect()}
    assert rep["customers"]["records_loaded"] == 0 and rep["customers"]["existing_matched"] == 6
    assert again.customers.count() == load.customers.count()
    assert sorted(r[0] for r in again.products.select("product_id").collect()) == [1, 2, 3, 4]
    assert again.orders.agg(F.max("order_id")).first()[0] == 6
    assert again.order_items.count() == 8


def test_a_run_starts_again_when_another_is_published_first(spark, load, monkeypatch):
    publish, latest = versions.publish, latest_version(spark, load.root)

    def publish_late(spark_, root, base, run, tables):
        if base == latest:
            new = versions.write_run(load.orders, root, "orders", "meanwhile")
            publish(spark_, root, base, "meanwhile", {"orders": base.tables["orders"].plus(new)})
        return publish(spark_, root, base, run, tables)

    monkeypatch.setattr(versions, "publish", publish_late)
    late = run_cleaning_load(spark, customers(spark), products(spark), sales(spark), stored(spark), load.root, run="late")
    assert late.version.number == latest.number + 2
    assert late.orders.count() == etl.open_load(spark, load.root, latest).orders.count() + 6


def test_oversize_lines_are_rejected(spark, load):
    rows = [("T1", "C1", "P1", "2000000", "9999.99", "2024-01-02", "Completed", TS, "s.csv", 1),
            ("T1", "C1", "P1", "1", "9999.99", "2024-01-02", "Completed", TS, "s.csv", 2)]
    found = load_sales(spark.createDataFrame(rows, RAW_SALES), load.customer_key_map, load.product_key_map)
    assert {r["line_number"]: r["outcome"] for r in found.tagged.collect()} == {1: "oversize_amount", 2: None}
    assert [tuple(r) for r in found.orders.select("total_amount", "line_count").collect()] == [(Decimal("9999.99"), 1)]


def test_sales_are_numbered_across_slices(spark, load, monkeypatch):
    monkeypatch.setattr(keys, "_SLICE_ROWS", 5)
    # Every order has two lines and a copy of the first; 50 copies of one line have no transaction id.
    ids = [f"T{i * 37 % 100:03d}" for i in range(100)]
    rows = [(t, "C1", "P1", q, "10", "2024-01-02", "Completed", TS, f"s{f}.csv", i)
            for f, q in ((1, "1"), (2, "2"), (3, "1.0")) for i, t in enumerate(ids)]
    rows += [(None, "C1", "P1", "1", "10", "2024-01-02", "Completed", TS, "s4.csv", i) for i in range(50)]
    found = load_sales(spark.createDataFrame(rows, RAW_SALES), load.customer_key_map, load.product_key_map, order_base=7, item_base=70)
    assert [tuple(r) for r in found.orders.orderBy("order_id").select("order_id", "transaction_id", "total_amount", "line_count").collect()] == [
        (8 + i, f"T{i:03d}", Decimal("30.00"), 2) for i in range(100)]
    assert [tuple(r) for r in found.lines.orderBy("order_item_id").select("order_item_id", "order_id", "transaction_id", "source_file").collect()] == [
        (71 + i, 8 + i // 2, f"T{i // 2:03d}", f"s{1 + i % 2}.csv") for i in range(200)]
    assert {r[0]: r[1] for r in found.tagged.groupBy("outcome").count().collect()} == {
        None: 200, "duplicate": 149, "missing_transaction_id": 1}


def test_restart_after_partial_write(spark, workdir):
    folder = workdir + "/restart"
    args = [customers(spark), products(spark), sales(spark), stored(spark), folder]
    with pytest.raises(LoadStopped):
        run_cleaning_load(spark, *args, stop_after="products")
    # A stopped sales stage left a partial table behind (made-up garbage rows).
    spark.range(3).write.mode("overwrite").parquet(folder + "/order_items/run=first-on-0")
    done = run_cleaning_load(spark, *args)
    single = run_cleaning_load(spark, *args[:-1], workdir + "/single")
    cols = ["order_item_id", "order_id", "transaction_id", "customer_id", "product_id", "quantity", "subtotal"]
    assert sorted(done.sales_lines.select(cols).collect()) == sorted(single.sales_lines.select(cols).collect())
    assert sorted(done.order_items.collect()) == sorted(single.order_items.collect())
    assert sorted(done.report.collect()) == sorted(single.report.collect())


def test_orders_can_keep_source_status(spark, load):
    s = load_sales(sales(spark), load.customer_key_map, load.product_key_map, order_status=None)
    got = {r["transaction_id"]: r["status"] for r in s.orders.collect()}
    assert got == {"T1": "Cancelled", "T2": "Completed", "T6": None}


def test_constraints_name_every_broken_rule(spark):
    # Rows made up to break one rule each.
    tables = {
        "customers": spark.createDataFrame(
            [(1, "A", "B", "a@x.test", None, None), (1, "A", None, "A@x.test", "1" * 21, None)],
            "customer_id long, first_name string, last_name string, email string, phone string, city string"),
        "products": spark.createDataFrame([(1, "P", "Home", Decimal("100000000.00")), (None, "P", "Home", Decimal("1.00"))],
                                          "product_id long, product_name string, category string, price decimal(12,2)"),
        "orders": spark.createDataFrame([(1, 9, dt.date(2024, 1, 1), Decimal("1.00"), "Completed")],
                                        "order_id long, customer_id long, order_date date, total_amount decimal(14,2), status string"),
        "order_items": spark.createDataFrame([(1, 1, 1, 1, Decimal("1.005"), Decimal("1.00")), (2, 5, 1, 1, Decimal("1.000"), Decimal("1.00"))],
                                             "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,3), subtotal decimal(12,2)"),
    }
    assert sorted(tuple(r) for r in check_constraints(tables).select("table_name", "rule", "column_name", "violations").collect()) == [
        ("customers", "max_length", "phone", 1), ("customers", "not_null", "last_name", 1), ("customers", "unique", "customer_id", 2),
        ("customers", "unique_ignore_case", "email", 2), ("order_items", "decimal_range", "unit_price", 1),
        ("order_items", "foreign_key", "order_id", 1), ("orders", "foreign_key", "customer_id", 1),
        ("products", "decimal_range", "price", 1), ("products", "not_null", "product_id", 1)]


def test_stored_customers_are_read_from_their_export(spark, workdir):
    stored(spark).write.parquet(workdir + "/stored_customers.parquet")
    assert sorted(jobs.database_scan(spark, workdir).collect()) == sorted(stored(spark).collect())


def test_customers_and_products_are_loaded_without_the_sales(spark, workdir):
    args = [spark, customers(spark), products(spark), sales(spark), stored(spark), workdir]
    rows = lambda tables: [sorted(map(str, getattr(tables, name).collect()))
                           for name in ("customers", "customer_key_map", "products", "product_key_map")]
    alone = rows(load_parents(*args))
    assert alone == rows(load_parents(*args))  # the stages are complete now
    assert latest_version(spark, workdir).number == 0 and not is_committed(spark, workdir, "first-on-0.sales")
    assert alone == rows(run_cleaning_load(*args)) == rows(load_parents(*args))
