import json
import os
import random
import tempfile

import pytest

from martlake.plans.etl import load_csv_exports
from martlake.schemas import STORED_CUSTOMERS
from martlake.sources.files import read_catalog_json
from martlake.sources.sinks import commit_marker, is_committed, write_table


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_catalog_json_layouts(spark, workdir, layout):
    # Made-up product documents and reviews.
    docs = [
        {"product_id": "E1", "name": "Phone", "category": "Electronics", "price": 10.5, "stock": 2,
         "specifications": {"brand": "Acme", "sizes_available": "[\"S\", \"M\"]"},
         "reviews": [{"user_id": "U1", "username": "u", "rating": 5, "comment": "ok", "date": "2024-01-15"},
                     {"user_id": "U2", "username": "v", "rating": None, "comment": "ok", "date": "2024-01-16T10:00:00Z"}],
         "tags": ["a"], "warranty_months": 12, "created_at": "2024-01-01T00:00:00Z", "updated_at": "2024-01-02T00:00:00Z"},
        {"product_id": "E2", "name": "Cable", "category": "Electronics", "specifications": {}, "tags": [],
         "created_at": "2024-01-01T00:00:00Z", "updated_at": "2024-01-01T00:00:00Z"},
    ]
    path = workdir + "/catalog.json"
    with open(path, "w") as f:
        if layout == "array":
            json.dump(docs, f, indent=2)
        else:
            f.write("\n".join(json.dumps(d) for d in docs))
    rows = {r["product_id"]: r for r in read_catalog_json(spark, path).collect()}
    assert rows["E1"]["reviews"][0]["rating"] == 5 and rows["E1"]["reviews"][1]["rating"] is None
    assert rows["E1"]["reviews"][0]["date"] is not None and rows["E1"]["reviews"][1]["date"] is not None
    assert rows["E2"]["reviews"] is None and rows["E1"]["specifications"]["brand"] == "Acme"


def test_a_folder_with_both_json_layouts_is_read_whole(spark, workdir):
    folder = tempfile.mkdtemp(dir=workdir)
    with open(folder + "/array file.json", "w") as f:
        json.dump([{"product_id": "a", "tags": []}, {"product_id": "b", "tags": [["x"]]}], f, indent=1)
    with open(folder + "/lines.json", "w") as f:
        f.write('{"product_id": "c", "tags": []}\n{"product_id": "d"}\n')
    assert sorted(r["product_id"] for r in read_catalog_json(spark, folder).select("product_id").collect()) == ["a", "b", "c", "d"]


def test_csv_files_are_loaded_into_all_tables(spark, workdir):
    # The exports below are made up for the test.
    files = {
        "customers": 'customer_id,first_name,last_name,email,phone,city,registration_date\n'
                     'C1,"Ann ""A""",Lee,a@x.test,9876543210,"Pune, West",2024-01-02\nC2,Bo,Fox,NA,,,\n',
        "products": 'product_id,product_name,category,price,stock_quantity\n\nP1,"two\nlines",toys,2.50,N/A\n',
        "sales": 'transaction_id,customer_id,product_id,quantity,unit_price,transaction_date,status\n'
                 'T1,C1,P1,2,2.50,2024-02-01,Done\nT1,C1,P1,2,2.50,2024-02-01,Done\nT2,C2,P1,1,2.50,2024-02-01,Done\n',
    }
    for name, text in files.items():
        os.makedirs(f"{workdir}/{name}")
        with open(f"{workdir}/{name}/export.csv", "w") as f:
            f.write(text)
    stored = spark.createDataFrame([], STORED_CUSTOMERS)
    load = load_csv_exports(spark, workdir, stored, workdir + "/load")
    assert [(r["first_name"], r["city"]) for r in load.customers.collect()] == [('Ann "A"', "Pune, West")]
    assert [(r["product_name"], r["stock_quantity"]) for r in load.products.collect()] == [("two\nlines", 0)]
    assert [(r["transaction_id"], str(r["total_amount"])) for r in load.orders.collect()] == [("T1", "5.00")]
    assert load.order_items.count() == 1
    report = {r["source"]: (r["records_read"], r["duplicates_removed"], r["records_dropped"]) for r in load.report.collect()}
    assert report == {"customers": (2, 0, 1), "products": (1, 0, 0), "sales": (3, 1, 1)}


def test_commit_markers(spark, workdir):
    assert not is_committed(spark, workdir, "stage")
    write_table(spark.range(3), workdir, "t")
    commit_marker(spark, workdir, "stage")
    assert is_committed(spark, workdir, "stage")
    assert spark.read.parquet(workdir + "/t.parquet").count() == 3
