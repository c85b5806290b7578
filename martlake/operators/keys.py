"""Ordering, dense keys and first-row-per-key selection at scale.

Building blocks used throughout the cleaning load:

* :func:`number_rows` gives rows consecutive numbers in a chosen order without
  funnelling them through one task (a global ``row_number()`` window would).
* :func:`flag_first` marks the first row of each key group in file order with
  an aggregation that combines map-side, so a key holding a large share of the
  rows does not overload one task.
* :func:`in_slices` deals rows out by ranges of a text key, so that all that follows
  within a range or a key (first copies, totals, running numbers) needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import materialize

# Row order of an export: the numeric file position (see with_file_position),
# then the scan row id breaking ties between verbatim copies of a line.
FILE_ORDER = ("_pos", "_rid")

_LINE_OFFSET = 1 << 31

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order_cols: list[str] | tuple[str, ...], key_col: str,
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = start, start+1, … following ``order_cols`` (ascending).

    The frame is range-partitioned and sorted on the order, each row gets its
    index within its partition, and the intermediate result is written once so
    the ranges are fixed.  Partition sizes (one row per partition) give each
    partition its offset.  Work is spread over all tasks; only the tiny offsets
    table is broadcast, its size bounded by the partition count.
    """
    cols = list(order_cols)
    parted = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    tagged = materialize(
        parted.sortWithinPartitions(*cols).withColumn("_nr_id", F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright("_nr_id", _LOCAL_BITS)
    local = F.col("_nr_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_nr_part")).agg(F.count(F.lit(1)).alias("_nr_n"))
    before = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_nr_part", F.coalesce(F.sum("_nr_n").over(before), F.lit(0)).alias("_nr_off"))
    return (
        tagged.withColumn("_nr_part", part)
        .join(F.broadcast(offsets), "_nr_part")
        .withColumn(key_col, (F.lit(start) + F.col("_nr_off") + local).cast("bigint"))
        .drop("_nr_part", "_nr_off", "_nr_id")
    )


# Rows that a slice is meant to hold, and the most slices that are made.
_SLICE_ROWS, _MOST_SLICES = 30_000, 1000


def in_slices(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``_slice``, which rises with the text ``key``, and bring the rows of each slice together.

    Windows that are partitioned by ``_slice``, alone or with other columns, need no shuffle
    afterwards.  A key is never split; rows without one are spread over slices below 0 by ``_rid``.
    ``keys`` holds the key column of all rows.  The slices' limits come from some 20 keys
    a slice, which decides how even they are, but no result.
    """
    present = keys.select(key).where(F.col(key).isNotNull())
    rows = present.count()
    slices = min(_MOST_SLICES, rows // _SLICE_ROWS + 1)
    limits = []
    if slices > 1:
        seen = sorted(r[0] for r in present.sample(min(1.0, 20 * slices / rows), seed=1).collect())
        limits = sorted({seen[len(seen) * i // slices] for i in range(1, slices)}) if seen else []
    spread = -1 - F.pmod(F.xxhash64("_rid"), F.lit(slices))
    number = F.when(F.col(key).isNull(), spread).otherwise(_limits_up_to(F.col(key), limits))
    return df.withColumn("_slice", number.cast("int")).repartition("_slice")


def _limits_up_to(value: Column, limits: list[str]) -> Column:
    """How many of the sorted ``limits`` are not above ``value``, found in two steps."""
    if not limits:
        return F.lit(0)
    step = int(len(limits) ** 0.5) + 1
    up_to = lambda some: F.size(F.filter(some, lambda limit: limit <= value))
    block = up_to(F.array(*map(F.lit, limits[::step]))) - 1
    within = up_to(F.slice(F.array(*map(F.lit, limits)), block * step + 1, F.lit(step)))
    return F.when(value < limits[0], 0).otherwise(block * step + within)


def with_file_position(df: DataFrame, file_col: str = "source_file", line_col: str = "line_number") -> DataFrame:
    """Add ``_rid`` (scan row id) and ``_pos``, a bigint that sorts like (file, line).

    Files are ranked once (one row per file, numbered with :func:`number_rows`)
    and ``_pos = file_rank * 2^32 + line``.  Ordering and "first row"
    aggregations then work on one 64-bit value, which Spark aggregates with
    its hash-based operator instead of sorting rows by text.
    """
    if "_rid" not in df.columns:
        df = df.withColumn("_rid", F.monotonically_increasing_id())
    files = number_rows(df.select(F.col(file_col).alias("_f")).distinct(), ["_f"], "_file_rank", start=0)
    return (
        df.join(files, df[file_col].eqNullSafe(files["_f"]), "left")
        .withColumn("_pos", F.col("_file_rank") * (1 << 32) + F.col(line_col).cast("bigint") + _LINE_OFFSET)
        .drop("_f", "_file_rank")
    )


def order_struct(cols: list[str] | tuple[str, ...] = FILE_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def flag_first(df: DataFrame, key_cols: list[Column | str], flag: str = "_is_first",
               order: str | tuple[str, ...] = "_pos", id_col: str = "_rid") -> DataFrame:
    """Add boolean ``flag``: true for the first row in ``order`` of each key.

    NULL key values form one group.  The first row per key is found with a
    ``min_by`` aggregation -- partially aggregated before the shuffle, so a hot
    key costs no more than a cold one -- and joined back on the unique row id.
    ``order`` is one numeric column (hash aggregation) or a tuple of columns
    compared in turn.  Rows tied in ``order`` are verbatim copies; one of them
    is flagged.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in key_cols]
    if isinstance(order, str):
        first_id = F.min_by(id_col, order)
    else:
        first_id = F.min(order_struct(tuple(order) + (id_col,))).getField(id_col)
    firsts = df.groupBy(*keys).agg(first_id.alias(id_col)).select(id_col, F.lit(True).alias(flag))
    return df.join(firsts.hint("shuffle_hash"), id_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def rank_in_table(df: DataFrame, order_cols: list[str], name: str, id_col: str = "_rid") -> DataFrame:
    """Rank of each row over the whole table in ``order_cols`` order, from 1.

    Standard ``rank`` semantics: rows with equal order values (verbatim copies
    of a line) share the rank of the first of them and the next row skips.
    Rows are numbered in order (ties broken by ``id_col``), then each group of
    equal order values takes its smallest number.  File order
    (``source_file``, ``line_number``) is ranked on the numeric file position.
    """
    if list(order_cols) == ["source_file", "line_number"]:
        df = with_file_position(df) if "_pos" not in df.columns else df
        order_cols = ["_pos"]
    numbered = number_rows(df, list(order_cols) + [id_col], "_rank_rn")
    first = numbered.groupBy(*order_cols).agg(F.min("_rank_rn").alias(name))
    return numbered.drop("_rank_rn").join(first, list(order_cols), "left")


def left_join_on_present(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """``df LEFT JOIN other USING (key)``, with rows whose key is NULL kept out of the join.

    NULL keys never match, but a shuffle join would still send all of them to
    one partition; they are passed through with NULL columns instead.
    """
    present = df.filter(F.col(key).isNotNull()).join(other, key, "left")
    absent = df.filter(F.col(key).isNull())
    for f in other.schema.fields:
        if f.name != key:
            absent = absent.withColumn(f.name, F.lit(None).cast(f.dataType))
    return present.unionByName(absent.select(*present.columns))
