"""Relational tables turned into nested documents for a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_documents(orders: DataFrame, order_items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One document per order, with its customer and its items (by ``order_item_id``) inside.

    Items keep the price they were sold at.  A product on two lines gives two elements.
    """
    item = F.struct("product_id", "product_name", "category", "quantity", "unit_price", "subtotal")
    items = order_items.join(products.select("product_id", "product_name", "category"), "product_id", "left").groupBy("order_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("order_item_id", item.alias("item")))), lambda x: x["item"]).alias("items"))
    buyers = customers.select("customer_id", F.struct("customer_id", "first_name", "last_name", "email", "city").alias("customer"))
    return orders.join(buyers, "customer_id", "left").join(items, "order_id").select(
        "order_id", "transaction_id", "order_date", "status", "total_amount", "customer", "items")
