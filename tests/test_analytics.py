import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from martlake import jobs
from martlake.operators import approx, baskets, identity
from martlake.operators.keys import rank_in_table
from martlake.sources.tables import with_row_id
from tests.conftest import data_dir


def test_basket_pairs_brute_force(spark):
    rnd = random.Random(3)
    products = [f"P{i:02d}" for i in range(12)]
    orders = {o: rnd.sample(products, rnd.randint(1, 6)) for o in range(200)}
    orders[999] = products[:]  # one large order, larger than the block size used below
    rows = [(o, p) for o, ps in orders.items() for p in ps]
    rows += [(5, orders[5][0])]  # a product twice in one order counts once
    lines = spark.createDataFrame(rows, "order_id long, source_product_id string")
    got = {(r["product_a"], r["product_b"]): r for r in baskets.market_basket_pairs(lines, min_orders=3, block=4).collect()}
    count = {}
    for ps in orders.values():
        for a, b in itertools.combinations(sorted(set(ps)), 2):
            count[(a, b)] = count.get((a, b), 0) + 1
    expect = {k: v for k, v in count.items() if v >= 3}
    assert {k: r["orders_together"] for k, r in got.items()} == expect
    per = {p: sum(p in set(ps) for ps in orders.values()) for p in products}
    a, b = next(iter(expect))
    assert abs(got[(a, b)]["confidence_ab"] - expect[(a, b)] / per[a]) < 1e-12
    assert abs(got[(a, b)]["support"] - expect[(a, b)] / len(orders)) < 1e-12


def _union_find(rows):
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for field in range(3):
        first = {}
        for i, r in enumerate(rows):
            k = r[field]
            if k is None:
                continue
            if k in first:
                parent[find(i)] = find(first[k])
            else:
                first[k] = i
    return [find(i) for i in range(len(rows))]


def test_identity_clusters_brute_force(spark):
    # Made-up customer rows: ids, emails and phones shared along chains.
    rows = [
        ("C1", "a@x.test", "9876543210", "f1", 1), ("C2", " A@X.test", None, "f1", 2), ("C3", None, "+919876543210", "f1", 3),
        ("C4", "b@x.test", None, "f1", 4), ("C4", "c@x.test", None, "f2", 1), ("C5", "C@x.test", "1234", "f2", 2),
        ("C6", None, None, "f2", 3), ("C7", None, "1234", "f2", 4), ("C8", "é@x.test", None, "f2", 5), ("C9", "e@x.test", None, "f2", 6),
    ]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string, source_file string, line_number int")
    ranked = rank_in_table(with_row_id(df), ["source_file", "line_number"], "seq")
    got = {(r["source_file"], r["line_number"]): (r["cluster_id"], r["cluster_size"]) for r in identity.customer_identity_clusters(ranked).collect()}
    norm = [(r[0], (r[1].strip().lower().replace("é", "e") if r[1] else None),
             ("+91-9876543210" if r[2] in ("9876543210", "+919876543210") else None)) for r in rows]
    roots = _union_find(norm)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][3], rows[i][4]))
    seq = {i: n + 1 for n, i in enumerate(order)}
    for i, r in enumerate(rows):
        members = [j for j in range(len(rows)) if roots[j] == roots[i]]
        assert got[(r[3], r[4])] == (min(seq[j] for j in members), len(members))


@pytest.mark.parametrize("order", ["shuffled", "descending"])
def test_components_of_long_chains(spark, order):
    ids = list(range(2, 1201))
    random.Random(8).shuffle(ids) if order == "shuffled" else ids.reverse()
    chain = [1, *ids]
    edges = [(member, k) for k, pair in enumerate(zip(chain, chain[1:])) for member in pair] + [(5000, -1), (4000, -1), (9000, -2)]
    found = identity.connected_components(spark.createDataFrame(edges, "member long, key long")).collect()
    assert {r["member"]: r["label"] for r in found} == {**dict.fromkeys(chain, 1), 4000: 4000, 5000: 4000, 9000: 9000}


def test_approximations_within_bounds(spark):
    d = data_dir()
    orders = jobs.cleaning_load(spark, d).orders
    exact = {r["m"]: r["n"] for r in orders.groupBy(F.trunc("order_date", "month").alias("m")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r["month"]: r["approx_customers"] for r in approx.approx_distinct_customers_monthly(orders).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert (est[m] == n) if n < 100 else abs(est[m] - n) <= 0.05 * n
    values = {}
    for r in orders.select(F.trunc("order_date", "month").alias("m"), F.col("total_amount").cast("double").alias("v")).collect():
        values.setdefault(r["m"], []).append(r["v"])
    for r in approx.approx_order_value_quantiles(orders).collect():
        vs = sorted(values[r["month"]])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(k / len(vs) - q) for k in ranks) <= 0.01 + 1 / len(vs)
    lines = jobs.cleaning_load(spark, d).sales_lines
    units = {r["p"]: r["u"] for r in lines.groupBy(F.col("source_product_id").alias("p")).agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    top = {r["product_id"]: r["est_units"] for r in approx.top_products_by_units(lines, 0.01).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(top)
    assert all(units[p] >= 0.005 * total and abs(u - units[p]) <= 0.001 * total for p, u in top.items())


def test_components_of_a_long_chain_and_singletons(spark):
    # members 0..199 linked in one chain (i and i+1 share a key), plus unlinked 500..509
    edges = [(i, f"k{i}") for i in range(200)] + [(i + 1, f"k{i}") for i in range(199)]
    edges += [(500 + j, f"solo{j}") for j in range(10)]
    df = spark.createDataFrame(edges, "member long, key string")
    got = {r["member"]: r["label"] for r in identity.connected_components(df).collect()}
    assert all(got[i] == 0 for i in range(200))
    assert all(got[500 + j] == 500 + j for j in range(10))
