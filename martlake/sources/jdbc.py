"""Parallel reads from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range queries on ``key``.

    The key's bounds are read first with one tiny aggregate query; Spark then
    issues one ``WHERE key >= a AND key < b`` query per partition, the first
    and last ranges open-ended, so no row is lost or repeated whatever the key
    gaps.  An empty table gives an empty frame with the table's schema.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
        .collect()[0]
    )
    lo, hi = bounds["LO"] if "LO" in bounds else bounds[0], bounds["HI"] if "HI" in bounds else bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Bulk-append a frame to a database table (one batched insert per partition)."""
    df.write.mode(mode).jdbc(url, table, properties=dict(properties or {}))
