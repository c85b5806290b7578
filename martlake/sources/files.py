"""JSON product catalogs."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.schemas import PRODUCT_DOCS


def _as_text_times(t: T.DataType) -> T.DataType:
    """The same type with every timestamp field read as text."""
    if isinstance(t, T.TimestampType):
        return T.StringType()
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text_times(f.dataType), f.nullable) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_as_text_times(t.elementType), t.containsNull)
    return t


def _cast_times(c, t: T.DataType):
    """Cast text back to the declared type; instants may be date-only or full ISO-8601."""
    if isinstance(t, T.TimestampType):
        return c.try_cast("timestamp")
    if isinstance(t, T.StructType):
        return F.struct(*[_cast_times(c.getField(f.name), f.dataType).alias(f.name) for f in t.fields])
    if isinstance(t, T.ArrayType) and isinstance(t.elementType, (T.StructType, T.TimestampType)):
        return F.transform(c, lambda x: _cast_times(x, t.elementType))
    return c


def read_catalog_json(spark: SparkSession, path: str, schema: T.StructType = PRODUCT_DOCS) -> DataFrame:
    """Read product documents with an explicit nested schema.

    Each file holds either a JSON array or one document per line.  Only an array
    has lines that start with ``[``; such files are read whole, as they can't be
    split, and the others line by line.  Instants may be written as a date only
    (``2024-01-15``) or as a full ISO-8601 time.
    """
    opens_array = F.startswith(F.ltrim("value"), F.lit("["))
    files = spark.read.text(path).groupBy(F.input_file_name().alias("file")).agg(F.max(opens_array).alias("whole")).collect()
    reader = spark.read.schema(_as_text_times(schema))
    raw = spark.createDataFrame([], _as_text_times(schema))
    for whole in (False, True):
        chosen = [unquote(f["file"]) for f in files if f["whole"] == whole]
        if chosen:
            raw = raw.unionByName(reader.option("multiLine", whole).json(chosen))
    return raw.select(*[_cast_times(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
