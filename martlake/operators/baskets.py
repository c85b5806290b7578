"""Products bought together: pair counts over orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one order handled per pairing task; larger orders are split
# into blocks of this size and their block pairs spread over tasks.
BLOCK = 64


def market_basket_pairs(lines: DataFrame, min_orders: int = 3, block: int = BLOCK) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` orders.

    Only products that are themselves in ``min_orders`` orders can be part of
    such a pair, so the others are pruned before pairing.  An order with many
    products is cut into blocks of ``block`` products; each pair of blocks
    becomes its own join key, so no task enumerates the pairs of a huge order
    alone.  Pair counts are partially aggregated before their shuffle.
    """
    baskets = lines.select("order_id", F.col("source_product_id").alias("product")).distinct()
    n_orders = lines.select("order_id").distinct().count()
    per_product = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("product_orders"))
    frequent = per_product.filter(F.col("product_orders") >= min_orders)
    b = baskets.join(frequent.select("product"), "product", "left_semi")
    sizes = b.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    b = b.join(sizes, "order_id").withColumn("nb", F.ceil(F.col("k") / block).cast("int")).withColumn(
        "blk", F.pmod(F.xxhash64("product"), F.col("nb")).cast("int")
    )
    # Each row meets every block of its order once: as the left side it is keyed
    # (blk, j) and as the right side (j, blk) for j over the order's blocks.
    other = F.explode(F.sequence(F.lit(0), F.col("nb") - 1))
    left = b.select("order_id", F.col("product").alias("product_a"), F.col("blk").alias("bl"), other.alias("br"))
    right = b.select("order_id", F.col("product").alias("product_b"), other.alias("bl"), F.col("blk").alias("br"))
    # A pair (a, b) meets exactly once, under key (blk(a), blk(b)); keeping
    # a < b leaves one row per unordered pair and order.
    pairs = left.join(right, ["order_id", "bl", "br"]).filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")).filter(
        F.col("orders_together") >= min_orders
    )
    fa = per_product.select(F.col("product").alias("product_a"), F.col("product_orders").alias("na"))
    fb = per_product.select(F.col("product").alias("product_b"), F.col("product_orders").alias("nb"))
    return counted.join(fa, "product_a").join(fb, "product_b").select(
        "product_a", "product_b", "orders_together",
        (F.col("orders_together") / F.lit(n_orders)).alias("support"),
        (F.col("orders_together") / F.col("na")).alias("confidence_ab"),
        (F.col("orders_together") / F.col("nb")).alias("confidence_ba"),
    )
