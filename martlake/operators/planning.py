"""Reports for planning: stock cover, cross-selling, brand trends, and where product data disagree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions import title_case
from martlake.session import materialize

# Rows that a cell of customers and products gets on average, see cross_sell_suggestions.
BOUGHT_PER_CELL, PARTNERS_PER_CELL = 200_000, 1_000_000


def stock_cover(products: DataFrame, sales_lines: DataFrame, window_days: int = 30) -> DataFrame:
    """Days that each product's stock lasts at the rate of the last ``window_days`` days.

    The window ends with the latest order date.  ``days_left`` is NULL for a
    product without sales in it.
    """
    last = sales_lines.agg(F.max("order_date")).first()[0]
    recent = sales_lines.filter(F.col("order_date") > F.date_sub(F.lit(last).cast("date"), window_days))
    sold = recent.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    units = F.coalesce("_sold", F.lit(0)).cast("bigint")
    return products.join(sold, "product_id", "left").select(
        "product_id", "product_name", "stock_quantity", units.alias("units_sold"),
        F.when(units > 0, F.col("stock_quantity").cast("double") * window_days / units).alias("days_left"),
    )


def _best_of_cell(k: int):
    """The function that finds each customer's ``k`` best products in one cell (see ``cross_sell_suggestions``)."""
    def best(key: tuple, bought: pa.Table, partners: pa.Table) -> pa.Table:
        found = {"customer_id": [], "product_id": [], "score": []}
        if bought.num_rows and partners.num_rows:
            names = pc.unique(partners["product_id"]).sort()  # by bytes, as Spark sorts text
            count = len(names)
            partners = partners.sort_by("product")
            known = pc.unique(partners["product"])
            row = pc.index_in(partners["product"], value_set=known).to_numpy()
            start = np.searchsorted(row, np.arange(len(known) + 1))
            offered, weight = pc.index_in(partners["product_id"], value_set=names).to_numpy(), partners["orders_together"].to_numpy()
            bought = bought.sort_by("customer_id")
            customer = bought["customer_id"].to_numpy()
            first = np.flatnonzero(np.r_[True, customer[1:] != customer[:-1]])
            has = pc.fill_null(pc.index_in(bought["product"], value_set=known), -1).to_numpy()
            owned = pc.fill_null(pc.index_in(bought["product"], value_set=names), -1).to_numpy()
            scores, place = np.zeros(count, np.int64), np.empty(count, np.int64)
            for at, end in zip(first, [*first[1:], len(customer)]):
                lists = [slice(start[r], start[r + 1]) for r in has[at:end] if r >= 0]
                if not lists:
                    continue
                for one in lists:  # the partners of one product are different ones
                    scores[offered[one]] += weight[one]
                met = np.concatenate([offered[one] for one in lists])
                order = np.arange(len(met))
                place[met] = order
                met = met[place[met] == order]  # each product once
                scores[owned[at:end][owned[at:end] >= 0]] = 0
                values = scores[met]
                least = max(np.partition(values, -k)[-k], 1) if len(met) > k else 1
                chosen = np.sort(met[values >= least])
                chosen = chosen[np.argsort(-scores[chosen], kind="stable")][:k]
                found["customer_id"].append(np.full(len(chosen), customer[at]))
                found["product_id"].append(chosen)
                found["score"].append(scores[chosen])
                scores[met] = 0
        if not found["score"]:
            return pa.table({"customer_id": pa.array([], pa.int64()), "product_id": pa.array([], pa.string()), "score": pa.array([], pa.int64())})
        joined = {name: np.concatenate(parts) for name, parts in found.items()}
        return pa.table(joined | {"product_id": names.take(pa.array(joined["product_id"]))})

    return best


def cross_sell_suggestions(sales_lines: DataFrame, pairs: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each customer that sell together with those they have bought.

    ``pairs`` has each pair of products once with ``orders_together``.  A
    product's score is the sum over its pairs with the customer's products.  Lines
    without a customer are left out.

    Customers are dealt into blocks and the products to suggest into shares, both of bounded
    size.  A cell of a block and a share gets what the block's customers bought and the
    partners of those products in the share.  It adds up whole scores and passes on only the
    ``k`` best of each customer, so the many scores between customers and products are
    never shuffled.
    """
    bought = sales_lines.where("customer_id is not null").select(
        F.col("customer_id").cast("bigint").alias("customer_id"), F.col("source_product_id").alias("product")).distinct()
    either_way = pairs.select(F.col("product_a").alias("product"), F.col("product_b").alias("product_id"), "orders_together").unionByName(
        pairs.select(F.col("product_b").alias("product"), F.col("product_a").alias("product_id"), "orders_together"))
    bought, either_way = materialize(bought, "bought"), materialize(either_way, "partners")
    blocks = max(1, -(-bought.count() // BOUGHT_PER_CELL))
    shares = max(1, -(-either_way.count() // PARTNERS_PER_CELL))
    bought = bought.withColumn("block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)))
    wanted = bought.select(F.col("block").alias("wanted_by"), "product").distinct()
    partners = either_way.join(wanted, "product").withColumn("share", F.pmod(F.xxhash64("product_id"), F.lit(shares)))
    cells = bought.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("share", F.col("share").cast("bigint"))
    scores = cells.groupBy("block", "share").cogroup(partners.groupBy("wanted_by", "share")).applyInArrow(
        _best_of_cell(k), "customer_id long, product_id string, score long")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "customer_id", "rank", "product_id", "score")


def region_brand_trend(fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, docs: DataFrame) -> DataFrame:
    """Units and revenue per month, customer state and catalog brand, with the change on the month before.

    A missing state or brand is a group of its own, so all facts are counted.
    """
    brands = dim_product.select("product_key", "product_id").join(
        docs.select("product_id", F.col("specifications").getItem("brand").alias("brand")), "product_id", "left")
    day = F.col("date_key")
    month = F.make_date((day / 10000).cast("int"), (day / 100 % 100).cast("int"), F.lit(1))
    sales = (
        fact_sales.join(dim_customer.select("customer_key", "state"), "customer_key", "left")
        .join(brands.select("product_key", "brand"), "product_key", "left")
        .groupBy(month.alias("month"), "state", "brand")
        .agg(F.sum("quantity_sold").cast("bigint").alias("units"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    )
    by_month = Window.partitionBy("state", "brand").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    change = F.when(follows, F.col("revenue") - F.lag("revenue").over(by_month))
    return sales.withColumn("revenue_change", change.cast("decimal(22,2)"))


def _any_differ(*values: Column) -> Column:
    """Whether at least two of the values are known and unequal."""
    known = F.filter(F.array(*values), lambda x: x.isNotNull())
    return F.array_size(F.array_distinct(known)) > 1


def product_source_comparison(products: DataFrame, product_key_map: DataFrame, docs: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each product's price and category in the product table, the catalog and the dimension, side by side."""
    sources = {
        "loaded": products.join(product_key_map, "product_id").select(
            F.col("source_product_id").alias("product_id"), F.col("price").alias("loaded_price"), F.col("category").alias("_loaded")),
        "in_catalog": docs.select("product_id", F.col("price").alias("catalog_price"), title_case("category").alias("_catalog")),
        "in_dimension": dim_product.filter("is_current").select(
            "product_id", F.col("unit_price").alias("dimension_price"), title_case("category").alias("_dimension")),
    }
    loaded, catalog, dimension = [df.withColumn(name, F.lit(True)) for name, df in sources.items()]
    found = loaded.join(catalog, "product_id", "full_outer").join(dimension, "product_id", "full_outer")
    prices = ["loaded_price", "catalog_price", "dimension_price"]
    return found.select(
        "product_id", *[F.coalesce(name, F.lit(False)).alias(name) for name in sources], *prices,
        _any_differ(*map(F.col, prices)).alias("price_differs"),
        _any_differ(F.col("_loaded"), F.col("_catalog"), F.col("_dimension")).alias("category_differs"),
    )
