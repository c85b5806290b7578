"""Session settings and the shared scratch area for materialized intermediates."""

from __future__ import annotations

import itertools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC instants, adaptive execution (runtime
# broadcast of small sides, skew-join splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Starting point for a large cluster (hundreds of executors, tens of TB per
# job): many initial shuffle partitions that adaptive execution coalesces to
# ~256 MB each, scan splits of the same size, skewed join partitions split
# when 5x the median, and runtime broadcast only below 64 MB.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "martlake", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (UI off)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


# How the library's own tables are stored; the texts of sales lines take about half the space of Spark's default.
TABLE_OPTIONS = {"compression": "zstd"}

_RUN_ID = uuid.uuid4().hex[:12]
_counter = itertools.count()


def scratch_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach; it is never a
    machine-local temporary folder chosen by the library.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/") + f"/martlake-{_RUN_ID}"


def shared_dir(spark: SparkSession) -> str:
    """Folder under ``spark.checkpoint.dir`` for outputs reused across runs (keyed by content)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/") + "/martlake-shared"


def _code_fingerprint() -> str:
    """Hash of this package's source, so reused outputs never outlive a code change."""
    import hashlib
    import pathlib

    h = hashlib.sha1()
    for f in sorted(pathlib.Path(__file__).parent.rglob("*.py")):
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


CODE_FINGERPRINT = _code_fingerprint()


def input_fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Hash of the input folder's tables: names, sizes and modification times."""
    import hashlib

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(input_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    h = hashlib.sha1(input_dir.encode())
    it = fs.listFiles(path, True)
    entries = []
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        h.update(e.encode())
    return h.hexdigest()[:12]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    return f"{scratch_dir(spark)}/{name}-{next(_counter)}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the scratch area and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the sources), fixes the values of order-dependent columns, and
    gives adaptive execution exact sizes for the next joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.mode("overwrite").options(**TABLE_OPTIONS).parquet(path)
    return spark.read.parquet(path)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
