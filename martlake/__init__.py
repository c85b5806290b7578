"""martlake: retail data preparation and analytics on Spark.

The package turns raw shop exports (customers, products, sales lines), a nested
product catalog and dated change feeds into validated normalized tables, a
star-schema warehouse and business reports.  Every job is a function from
DataFrames (or a folder of input tables) to DataFrames, so Catalyst plans the
whole computation and the same code runs on a laptop or a large cluster.

Layout:

* ``functions``  column expressions (date, phone, number and text cleaning)
* ``sources``    readers and writers with explicit schemas
* ``operators``  table operations: dedup, keys, orders, reports, catalog, dimensions
* ``plans``      multi-stage jobs: the cleaning load and the warehouse build
* ``streaming``  Structured Streaming versions of the ingest and merge jobs
* ``jobs``       one function per named job, taking (spark, input_dir)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
