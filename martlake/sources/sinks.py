"""Table sinks with commit markers, for loads that can be stopped and resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import table_path

_MARKER = "_STAGE_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def gathered(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns`` before a partitioned write.

    Each folder gets few files, and adaptive execution splits the rows of a
    large one over as many tasks as their size asks for.
    """
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as ``<root>/<name>.parquet`` and return the written table.

    ``overwrite`` replaces any partial output left by an interrupted attempt.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = gathered(df, *partition_by).write.mode(mode).partitionBy(*partition_by)
    path = table_path(root, name)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def commit_marker(spark: SparkSession, root: str, stage: str) -> None:
    """Record that ``stage`` finished writing all of its tables under ``root``."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{_MARKER}.{stage}")
    fs.create(p, True).close()


def is_committed(spark: SparkSession, root: str, stage: str) -> bool:
    fs, p = _fs(spark, f"{root.rstrip('/')}/{_MARKER}.{stage}")
    return bool(fs.exists(p))


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str, tag: str) -> None:
    """Replace, in place, the partitions of the table at ``path`` that ``df`` holds.

    ``df`` may read the same table, so it is first written to a staging folder
    (named by ``tag``, beside the table) and then moved in with dynamic
    partition overwrite; partitions not in ``df`` are untouched.  The staging
    folder, made by this call, is removed afterwards.
    """
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging/{tag}"
    df.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        gathered(staged, partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    fs, p = _fs(spark, staging)
    fs.delete(p, True)
