"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Sketches are mergeable partial aggregates, so the shuffle carries one small
sketch per group and task instead of the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.analytics import month_start


def approx_distinct_customers_monthly(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per month (HLL sketch).

    With ``lg_config_k`` 14 the relative standard error is about 0.8%; small
    sets are held as exact coupon lists, so counts below a few hundred are
    exact in practice.
    """
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), lg_config_k)).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month.

    ``percentile_approx`` returns actual values with rank error at most
    1/``accuracy`` of the month's orders.
    """
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    ).select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def top_products_by_units(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose units sold reach ``share`` of all units.

    Units per product are summed with map-side partial aggregation (at most one
    row per product and task crosses the network), which makes the reported
    units exact; the total is one aggregate value.
    """
    per = lines.groupBy(F.col("source_product_id").alias("product_id")).agg(F.sum("quantity").alias("units"))
    total = lines.agg(F.sum("quantity")).first()[0] or 0
    return per.filter(F.col("units") >= F.lit(share * total)).select(
        "product_id", F.col("units").cast("bigint").alias("est_units")
    )
