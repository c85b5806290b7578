"""Tables published by versions."""

import pytest

from martlake.sources.versions import (
    Version, VersionConflict, latest_version, publish, read_stored, read_version, version_of_run, write_run,
)


def rows(spark, root, version, name="t"):
    return sorted(tuple(r) for r in read_stored(spark, root, name, version.tables[name]).collect())


def test_runs_append_and_replace_partitions(spark, workdir):
    assert latest_version(spark, workdir) == Version()
    table = lambda *r: spark.createDataFrame(r, "k string, month int")
    first = publish(spark, workdir, Version(), "a", {"t": write_run(table(("x", 1), ("y", 2)), workdir, "t", "a", "month")})
    new = write_run(table(("z", 2), ("w", 3)), workdir, "t", "b", "month")
    assert rows(spark, workdir, latest_version(spark, workdir)) == [("x", 1), ("y", 2)]  # b isn't visible yet
    second = publish(spark, workdir, first, "b", {"t": first.tables["t"].plus(new)})
    assert rows(spark, workdir, second) == [("w", 3), ("x", 1), ("y", 2), ("z", 2)]
    other = write_run(table(("n", 2)), workdir, "t", "c", "month")
    third = publish(spark, workdir, second, "c", {"t": second.tables["t"].replacing(other, ["month=2"])})
    assert rows(spark, workdir, third) == [("n", 2), ("w", 3), ("x", 1)]
    assert rows(spark, workdir, read_version(spark, workdir, 1)) == [("x", 1), ("y", 2)]
    assert version_of_run(spark, workdir, "b") == second and version_of_run(spark, workdir, "d") is None
    plan = read_stored(spark, workdir, "t", third.tables["t"]).where("month = 1")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_of_two_runs_on_one_version_the_later_gets_a_conflict(spark, workdir):
    table = write_run(spark.range(3).toDF("k"), workdir, "t", "a")
    publish(spark, workdir, Version(), "a", {"t": table})
    with pytest.raises(VersionConflict):
        publish(spark, workdir, Version(), "b", {"t": table})
    assert latest_version(spark, workdir).run == "a"


def test_an_empty_partitioned_table_keeps_its_columns(spark, workdir):
    empty = write_run(spark.createDataFrame([], "k string, month int"), workdir, "t", "a", "month")
    assert read_stored(spark, workdir, "t", empty).columns == ["k", "month"]
