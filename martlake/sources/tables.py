"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.schemas import INPUT_SCHEMAS
from martlake.session import table_path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<name>.parquet``).

    Known tables are read with their declared schema, so a drifting file is
    cast or rejected instead of silently changing types downstream.
    """
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_input(spark, data_dir, n) for n in names}


def with_row_id(df: DataFrame, name: str = "_rid") -> DataFrame:
    """Add a unique 64-bit row id taken at the scan.

    ``(source_file, line_number, _rid)`` is then a total order even when an
    export repeats a line verbatim.  The id is a function of the file split
    and the position in it, so a recomputed task reproduces it.
    """
    return df.withColumn(name, F.monotonically_increasing_id())
