import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlake.operators import keys
from martlake.operators.keys import flag_first, in_slices, number_rows, rank_in_table, with_file_position


def test_number_rows_dense_in_order(spark):
    rnd = random.Random(7)
    rows = [(f"f{rnd.randint(0, 30):03d}", rnd.randint(1, 10_000), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "source_file string, line_number int, _rid long").repartition(13)
    got = number_rows(df, ["source_file", "line_number", "_rid"], "k", start=101, num_partitions=7).collect()
    expect = sorted(rows)
    by_key = sorted(got, key=lambda r: r["k"])
    assert [r["k"] for r in by_key] == list(range(101, 101 + len(rows)))
    assert [(r["source_file"], r["line_number"], r["_rid"]) for r in by_key] == expect


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "a int")
    assert number_rows(df, ["a"], "k").count() == 0


def test_flag_first_null_group_and_hot_key(spark):
    rows = [("a", "f1", 3, 0), (None, "f1", 1, 1), (None, "f0", 9, 2), ("a", "f0", 5, 3)]
    rows += [("hot", "f2", i, 10 + i) for i in range(3000)]
    df = spark.createDataFrame(rows, "email string, source_file string, line_number int, _rid long")
    expect = {("a", "f0", 5), (None, "f0", 9), ("hot", "f2", 0)}
    by_text = flag_first(df, ["email"], order=("source_file", "line_number")).filter("_is_first").collect()
    assert {(r["email"], r["source_file"], r["line_number"]) for r in by_text} == expect
    by_pos = flag_first(with_file_position(df), ["email"]).filter("_is_first").collect()
    assert {(r["email"], r["source_file"], r["line_number"]) for r in by_pos} == expect


def test_file_position_sorts_like_file_and_line(spark):
    rows = [("b.csv", 1, 0), ("a.csv", 10, 1), ("a.csv", 2, 2), ("c.csv", 0, 3)]
    df = with_file_position(spark.createDataFrame(rows, "source_file string, line_number int, _rid long"))
    got = [(r["source_file"], r["line_number"]) for r in df.orderBy("_pos").collect()]
    assert got == [("a.csv", 2), ("a.csv", 10), ("b.csv", 1), ("c.csv", 0)]


def test_rank_in_table_ties(spark):
    rows = [("b", 1, 0), ("a", 2, 1), ("a", 2, 2), ("a", 1, 3)]
    df = spark.createDataFrame(rows, "source_file string, line_number int, _rid long")
    got = sorted((r["source_file"], r["line_number"], r["seq"]) for r in rank_in_table(df, ["source_file", "line_number"], "seq").collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("a", 2, 2), ("b", 1, 4)]


def test_number_rows_partition_independent(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("v"))
    a = {r["v"]: r["k"] for r in number_rows(df.repartition(3), ["v"], "k", num_partitions=2).collect()}
    b = {r["v"]: r["k"] for r in number_rows(df.repartition(11), ["v"], "k", num_partitions=9).collect()}
    assert a == b and a[0] == 1 and a[1999] == 2000


def test_left_join_on_present_keeps_null_keys(spark):
    from martlake.operators.keys import left_join_on_present

    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    right = spark.createDataFrame([("a", 10)], "k string, w int")
    got = sorted((r["v"], r["w"]) for r in left_join_on_present(left, right, "k").collect())
    assert got == [(1, 10), (2, None), (3, None)]


def test_slices_rise_with_the_key_and_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(keys, "_SLICE_ROWS", 10)
    rows = [(f"T{i * 7919 % 300:04d}" if i % 9 else None, i) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, _rid long")
    sliced = in_slices(df, "k", df)
    limits = sorted((r["s"], r["low"], r["high"]) for r in sliced.where("k IS NOT NULL").groupBy(F.col("_slice").alias("s")).agg(
        F.min("k").alias("low"), F.max("k").alias("high")).collect())
    assert len(limits) > 40 and all(a[2] < b[1] for a, b in zip(limits, limits[1:]))
    assert sliced.where("k IS NULL").select("_slice").distinct().count() > 40
    assert sliced.where("k IS NULL").agg(F.max("_slice")).first()[0] < 0
    counted = sliced.withColumn("n", F.count("*").over(Window.partitionBy("_slice", "k"))).withColumn(
        "m", F.row_number().over(Window.partitionBy("_slice").orderBy("k", "_rid")))
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
