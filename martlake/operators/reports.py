"""Business reports over the normalized tables and the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH_NAME = "MMMM"


def full_name(first: str = "first_name", last: str = "last_name") -> F.Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def customer_purchase_history(customers: DataFrame, orders: DataFrame, order_items: DataFrame,
                              min_orders: int = 2, min_spent: float = 5000) -> DataFrame:
    """Customers with at least ``min_orders`` orders and spend above ``min_spent``.

    Items are summed per order before the join to orders, so the join works on
    one row per order instead of one per item (and each joined row is a
    distinct order).
    """
    per_order = order_items.groupBy("order_id").agg(F.sum("subtotal").alias("order_spent"))
    per_customer = (
        orders.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("order_spent").alias("total_spent"))
        .filter((F.col("total_orders") >= min_orders) & (F.col("total_spent") > F.lit(min_spent)))
    )
    return (
        per_customer.join(customers.select("customer_id", "first_name", "last_name", "email"), "customer_id")
        .select(
            "customer_id", full_name().alias("customer_name"), "email", "total_orders",
            F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
        )
        .orderBy(F.col("total_spent").desc(), F.col("customer_id"))
    )


def category_sales(products: DataFrame, order_items: DataFrame, min_revenue: float = 10000) -> DataFrame:
    """Revenue, units and products sold per category above ``min_revenue``."""
    per_product = order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("num_products"),
            F.sum("units").cast("bigint").alias("total_quantity_sold"),
            F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
        .filter(F.col("total_revenue") > F.lit(min_revenue))
        .orderBy(F.col("total_revenue").desc(), "category")
    )


def year_range(year: int):
    """Date bounds of a year, so filters reach the scan as ranges."""
    return F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year + 1, 1, 1))


def monthly_sales_trend(orders: DataFrame, year: int = 2024) -> DataFrame:
    """Orders, revenue and running revenue per month of ``year`` that has orders.

    The running total is a window over at most twelve aggregated rows.
    """
    lo, hi = year_range(year)
    monthly = (
        orders.filter((F.col("order_date") >= lo) & (F.col("order_date") < hi))
        .groupBy(F.month("order_date").alias("month_num"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_amount").cast("decimal(20,2)").alias("monthly_revenue"),
        )
    )
    running = Window.orderBy("month_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        F.col("month_num").cast("int").alias("month_num"),
        F.date_format(F.make_date(F.lit(year), F.col("month_num"), F.lit(1)), MONTH_NAME).alias("month_name"),
        "total_orders", "monthly_revenue",
        F.sum("monthly_revenue").over(running).cast("decimal(20,2)").alias("cumulative_revenue"),
    ).orderBy("month_num")
