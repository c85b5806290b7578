"""Streaming steps and partitioned writes on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from martlake.schemas import NEW_REVIEWS, PRODUCT_DOCS
from martlake.sources.sinks import write_table
from martlake.sources.versions import latest_version, read_stored
from martlake.streaming import buckets
from martlake.streaming.merges import current_catalog, start_review_append


def test_a_large_folder_is_written_by_several_tasks(spark, workdir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "100k")
        rows = spark.range(0, 400_000, 1, 8).withColumn("month", F.when(F.col("id") % 100 == 0, 2).otherwise(1))
        table = write_table(rows, workdir, "facts", partition_by=["month"])
    finally:
        spark.conf.set(size, before)
    files = {r["month"]: r["n"] for r in table.select("month", F.input_file_name().alias("file")).groupBy("month").agg(
        F.count_distinct("file").alias("n")).collect()}
    assert files[1] > 2 and files[2] <= 2 and table.count() == 400_000


def buckets_at(version, table):
    return {f.rsplit("=", 1)[1]: f for f in version.tables[table].folders}


def test_review_batches_publish_catalog_versions_and_buckets_split(spark, workdir, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 20)
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    old = [("u", "n", 5, "old", at(0))]
    docs = spark.createDataFrame([(f"P{k}", old if k % 2 else None) for k in range(40)],
                                 f"product_id string, reviews {PRODUCT_DOCS['reviews'].dataType.simpleString()}")
    out, landing = workdir + "/out", workdir + "/landing"

    def deliver(*reviews):
        rows = [(number, product, "u", "n", 4, f"r{number}", at(minute)) for number, product, minute in reviews]
        spark.createDataFrame(rows, NEW_REVIEWS).coalesce(1).write.mode("append").parquet(landing)
        start_review_append(spark, landing, docs, out, workdir + "/checkpoint")
        return latest_version(spark, out)

    first = deliver((2, "P1", 9), (2, "P1", 9), (3, "P0", 1), (4, "unknown", 1))
    before = {r["product_id"]: r["reviews"] for r in current_catalog(spark, out).collect()}
    assert [r["comment"] for r in before["P1"]] == ["old", "r2"] and [r["comment"] for r in before["P0"]] == ["r3"]
    assert before["P2"] is None and len(before) == 40
    second = deliver((1, "P1", 5))
    after = {r["product_id"]: r["reviews"] for r in current_catalog(spark, out).collect()}
    assert [r["comment"] for r in after["P1"]] == ["old", "r1", "r2"] and len(after) == 40
    kept = buckets_at(first, "catalog").items() & buckets_at(second, "catalog").items()
    assert len(kept) == len(buckets_at(second, "catalog")) - 1  # one bucket was rewritten
    third = deliver(*[(k, f"P{k % 40}", k % 60) for k in range(5, 200)])
    assert third.notes["buckets"] > 10 and len(buckets_at(third, "catalog")) > len(buckets_at(second, "catalog"))
    grown = {r["product_id"]: r["reviews"] for r in current_catalog(spark, out).collect()}
    assert len(grown) == 40 and sum(len(r) for r in grown.values()) == 20 + 3 + 195
    assert read_stored(spark, out, "catalog", first.tables["catalog"]).count() == 40  # an earlier version can still be read


def test_a_key_changes_its_bucket_only_when_that_one_is_split(spark):
    keys = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    places = keys.select(*[buckets.bucket_of("k", n).alias(f"b{n}") for n in range(1, 20)]).collect()
    for n in range(1, 19):
        moved = {(r[n - 1], r[n]) for r in places if r[n - 1] != r[n]}
        assert moved == {(buckets._split_from(n, n), n)}
