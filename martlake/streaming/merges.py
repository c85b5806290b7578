"""Streaming merges: customer changes into the customer dimension, reviews into the catalog.

Both targets are stored in buckets by key (see ``buckets``), and every micro-batch publishes
a new version of them.  The state kept beside each target is the winning input per key (the
latest change per customer, the applied reviews per product); folding a batch into it is a
maximum or a set union, so the result does not depend on arrival order, batch sizes or
replays after a restart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.catalog import append_reviews
from martlake.operators.dimensions import CUSTOMER_TYPE1, scd1_merge
from martlake.schemas import CUSTOMER_CHANGES, NEW_REVIEWS
from martlake.streaming.buckets import current_table, merge_batch, start_tables
from martlake.streaming.common import run_available


def _merge_stream(stream: DataFrame, out_dir: str, checkpoint: str, key: str, merge: Callable):
    """Merge what ``stream`` has available into the tables at ``out_dir``, batch by batch."""
    query = hashlib.sha1(checkpoint.encode()).hexdigest()[:8]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, out_dir, f"{query}-{batch_id}", batch, key, merge)

    return run_available(stream.writeStream.foreachBatch(each_batch), checkpoint)


def start_customer_upserts(spark: SparkSession, changes_dir: str, base_dim: DataFrame, city_states: DataFrame,
                           out_dir: str, checkpoint: str, files_per_trigger: int = 1):
    """Merge newly arrived customer changes into the dimension."""
    start_tables(spark, out_dir, {"dim_customer": base_dim, "applied": spark.createDataFrame([], CUSTOMER_CHANGES)}, "customer_id")
    stream = spark.readStream.schema(CUSTOMER_CHANGES).option("maxFilesPerTrigger", files_per_trigger).parquet(changes_dir)
    order, columns = F.struct("changed_at", *CUSTOMER_TYPE1), CUSTOMER_CHANGES.fieldNames()

    def merge(tables: dict[str, DataFrame], batch: DataFrame) -> dict[str, DataFrame]:
        changes = tables["applied"].unionByName(batch.select(columns))
        latest = changes.groupBy("customer_id").agg(F.max_by(F.struct(columns), order).alias("c")).select("c.*")
        return {"applied": latest, "dim_customer": scd1_merge(tables["dim_customer"], latest, city_states)}

    return _merge_stream(stream, out_dir, checkpoint, "customer_id", merge)


def current_dimension(spark: SparkSession, out_dir: str) -> DataFrame:
    """The customer dimension as merged so far."""
    return current_table(spark, out_dir, "dim_customer")


def start_review_append(spark: SparkSession, reviews_dir: str, base_docs: DataFrame, out_dir: str, checkpoint: str,
                        files_per_trigger: int = 1):
    """Append newly arrived reviews to the catalog, each review id at most once.

    Each document keeps the number of its original reviews, which are followed by all
    applied ones in (posted_at, review_id) order.
    """
    start_tables(spark, out_dir, {
        "catalog": base_docs.withColumn("original_reviews", F.size("reviews")),  # NULL for a missing array
        "applied_reviews": spark.createDataFrame([], NEW_REVIEWS)}, "product_id")
    stream = spark.readStream.schema(NEW_REVIEWS).option("maxFilesPerTrigger", files_per_trigger).parquet(reviews_dir)

    def merge(tables: dict[str, DataFrame], batch: DataFrame) -> dict[str, DataFrame]:
        known = batch.select(NEW_REVIEWS.fieldNames()).join(tables["catalog"].select("product_id"), "product_id", "left_semi")
        applied = tables["applied_reviews"].unionByName(known).dropDuplicates(["review_id"])
        original = tables["catalog"].withColumn("reviews", F.slice("reviews", F.lit(1), F.col("original_reviews")))
        return {"applied_reviews": applied, "catalog": append_reviews(original, applied)}

    return _merge_stream(stream, out_dir, checkpoint, "product_id", merge)


def current_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    """The catalog as the last batch left it."""
    return current_table(spark, out_dir, "catalog").drop("original_reviews")
