"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import table_path


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, name))


def hash_place(column: str) -> Column:
    """Place of a value's hash between 0 and 1, in steps of 2^-53, for samples of any share."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / F.lit(float(1 << 53))


class Memo(dict):
    """Values of a pure function by key, emptied when ``limit`` keys are held.

    Most words of a text have been seen before, so per-word work is done once
    for the frequent ones while memory stays bounded on any vocabulary.
    """

    def __init__(self, make: Callable, limit: int = 250_000):
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def texts_of(column: pa.Array, rows: int = 256) -> Iterator[list[str]]:
    """The strings of an Arrow column in slices of ``rows``; null becomes the empty text."""
    for at in range(0, len(column), rows):
        yield [x or "" for x in column.slice(at, rows).to_pylist()]


def stretches(text: bytes, gap: re.Pattern, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in pieces of about ``size`` bytes that end after a match of ``gap``, so no word is cut."""
    at = 0
    while at < len(text):
        found = gap.search(text, at + size)
        end = found.end() if found else len(text)
        yield text[at:end]
        at = end
