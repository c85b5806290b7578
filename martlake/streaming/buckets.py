"""Tables that are updated key by key, in buckets that split as the tables grow.

The rows of a key lie in one bucket, chosen by the key's hash.  A batch rewrites the
buckets of its keys and publishes them, in all tables of the group, as one new version.
When the rows outgrow the buckets, the next buckets in turn are split in two (linear
hashing), so a bucket keeps its size and a batch rewrites no more for a larger table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.versions import latest_version, publish, read_stored, run_once, write_run

ROWS_PER_BUCKET = 100_000  # on average


def bucket_of(key: str, buckets: int) -> Column:
    """Bucket of a key among any number of ``buckets``.

    With one bucket more, only the keys of a single bucket change their place.
    """
    whole = 1 << (buckets.bit_length() - 1)  # buckets before the current round of splits
    fine = F.pmod(F.xxhash64(key), F.lit(2 * whole))
    return F.when(fine < buckets, fine).otherwise(fine - whole).cast("int")


def _split_from(bucket: int, buckets: int) -> int:
    """The one of the first ``buckets`` buckets that held the keys of a later ``bucket``."""
    while bucket >= buckets:
        bucket -= 1 << (bucket.bit_length() - 1)
    return bucket


def _size(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_BUCKET))


def start_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], key: str) -> None:
    """Publish the starting content of a group of tables, unless it has been."""
    def write(base):
        buckets = _size(sum(table.count() for table in tables.values()))
        return {name: write_run(table.withColumn("bucket", bucket_of(key, buckets)), root, name, "start", "bucket")
                for name, table in tables.items()}

    if latest_version(spark, root).number == 0:
        run_once(spark, root, "start", write)


def merge_batch(spark: SparkSession, root: str, run: str, batch: DataFrame, key: str,
                merge: Callable[[dict[str, DataFrame], DataFrame], dict[str, DataFrame]]) -> None:
    """Merge ``batch`` into the tables at ``root`` and publish them as their next version.

    ``merge`` gets those rows of each table that share a bucket with the batch, and returns
    them as they are after it.  A ``run`` that has been published is not repeated.
    """
    base = latest_version(spark, root)
    if base.run == run:
        return
    stored = {name: read_stored(spark, root, name, table) for name, table in base.tables.items()}
    rows = base.notes.get("rows") or sum(table.count() for table in stored.values())
    buckets = base.notes.get("buckets") or _size(rows)
    arrived = {r["bucket"]: r["count"] for r in batch.groupBy(bucket_of(key, buckets).alias("bucket")).count().collect()}
    if not arrived:
        return
    more = max(buckets, _size(rows + sum(arrived.values())))
    touched = sorted({*arrived, *(_split_from(bucket, buckets) for bucket in range(buckets, more))})
    folders = [f"bucket={bucket}" for bucket in touched]
    near = {name: read_stored(spark, root, name, table.only(folders)) for name, table in base.tables.items()}
    merged = merge({name: table.drop("bucket") for name, table in near.items()}, batch)
    changed = {}
    for name, table in merged.items():
        new = write_run(table.withColumn("bucket", bucket_of(key, more)), root, name, run, "bucket")
        rows += read_stored(spark, root, name, new).count() - near[name].count()
        changed[name] = base.tables[name].replacing(new, folders)
    publish(spark, root, base, run, changed, {"rows": rows, "buckets": more})


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as the last batch left it."""
    return read_stored(spark, root, name, latest_version(spark, root).tables[name]).drop("bucket")
