"""Readers and writers: Parquet tables, CSV drops, JSON catalogs, JDBC tables."""

from martlake.sources.tables import read_input, read_inputs, with_row_id
from martlake.sources.files import read_catalog_json
from martlake.sources.jdbc import read_jdbc_partitioned
from martlake.sources.sinks import write_table, commit_marker, is_committed

__all__ = [
    "read_input",
    "read_inputs",
    "with_row_id",
    "read_catalog_json",
    "read_jdbc_partitioned",
    "write_table",
    "commit_marker",
    "is_committed",
]
