"""Building and publishing the star schema: dimensions first, then facts.

The fact table is written partitioned by sale month, so month-filtered
reports read only their partitions.  Before the tables are published the
build checks that every fact key resolves in its dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import dimensions as dims
from martlake.operators.catalog import utc_date
from martlake.operators.facts import FACT_COLUMNS, fact_rows, month_fingerprints, new_facts, sale_month
from martlake.operators.keys import number_rows
from martlake.schemas import PRODUCT_DIMENSION
from martlake.session import table_path
from martlake.sources.sinks import commit_marker, is_committed, write_table
from martlake.sources.versions import StoredTable, Version, read_stored, run_once, write_run


@dataclass
class Warehouse:
    root: str
    version: Version
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    fact_sales: DataFrame
    fact_months: DataFrame  # sales, fingerprint and last key of each month, by run
    summary: DataFrame


class UnresolvedFactKeys(Exception):
    """Raised when facts reference keys missing from a dimension."""


def orphan_key_count(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Facts whose date, customer or product key is missing from its dimension (one row)."""
    checked = (
        fact.select("sale_key", "date_key", "customer_key", "product_key")
        .join(dim_date.select("date_key", F.lit(1).alias("_d")), "date_key", "left")
        .join(dim_customer.select("customer_key", F.lit(1).alias("_c")), "customer_key", "left")
        .join(dim_product.select("product_key", F.lit(1).alias("_p")), "product_key", "left")
    )
    return checked.agg(
        F.count_if(F.col("_d").isNull() | F.col("_c").isNull() | F.col("_p").isNull()).alias("orphan_keys")
    )


def load_warehouse(spark: SparkSession, orders: DataFrame, customers: DataFrame, customer_key_map: DataFrame,
                   sales_lines: DataFrame, product_changes: DataFrame, customer_changes: DataFrame,
                   city_states: DataFrame, out_dir: str, run: str = "first", dim_product: DataFrame | None = None) -> Warehouse:
    """Load dim_date, dim_customer (with type-1 changes), dim_product (type 2) and fact_sales.

    Each ``run`` publishes the next version of the tables in ``out_dir``.  Rows are recognized
    by what they describe, so stored surrogate keys stay.  Only what is new is written: new
    sales of the months that changed, and dimensions that differ.  A run on the same inputs
    as the last one therefore writes no facts.  ``dim_product`` is the product dimension
    of the first run, if it has been built already.
    """
    def write(base: Version) -> dict[str, StoredTable]:
        attempt, changed = f"{run}-on-{base.number}", {}
        stored = open_warehouse(spark, out_dir, base) if base.number else None

        def dimension(name: str, table: DataFrame) -> DataFrame:
            before = getattr(stored, name) if stored else None
            if before is not None and table_fingerprint(table) == table_fingerprint(before):
                return before
            changed[name] = write_run(table, out_dir, name, attempt)
            return read_stored(spark, out_dir, name, changed[name])

        dates, loaded = orders.select("order_date"), dims.build_dim_customer(customers, customer_key_map, city_states)
        if stored:
            dates = dates.unionByName(stored.dim_date.select(F.col("full_date").alias("order_date")))
            loaded = loaded.unionByName(stored.dim_customer.join(loaded.select("customer_key"), "customer_key", "left_anti"))
            versions = dims.scd2_rebuild(stored.dim_product, product_changes)
        else:
            versions = dims.scd2_merge(product_changes) if dim_product is None else dim_product
        dates = dimension("dim_date", dims.build_dim_date(dates))
        buyers = dimension("dim_customer", dims.scd1_merge(loaded, customer_changes, city_states))
        products = dimension("dim_product", versions)

        facts, last_key = fact_rows(sales_lines, products), 0
        if stored:
            known = stored.fact_months.groupBy("sale_month").agg(F.sum("sales").alias("sales"), F.sum("fingerprint").alias("fingerprint"))
            months = [r[0] for r in month_fingerprints(facts).join(
                known, ["sale_month", "sales", "fingerprint"], "left_anti").select("sale_month").collect()]  # bounded by the calendar
            if not months:
                return changed
            last_key = stored.fact_months.agg(F.max("last_key")).first()[0] or 0
            facts = new_facts(stored.fact_sales.where(F.col("sale_month").isin(months)), facts.where(sale_month().isin(months)))
        numbered = number_rows(facts, ["order_item_id"], "sale_key", start=last_key + 1).withColumn("sale_month", sale_month())
        sales = write_run(numbered.select(*FACT_COLUMNS, "source_product_id", "sale_month"), out_dir, "fact_sales", attempt, "sale_month")
        written = read_stored(spark, out_dir, "fact_sales", sales)
        counted = month_fingerprints(written).join(
            written.groupBy("sale_month").agg(F.max("sale_key").alias("last_key")), "sale_month")
        months = write_run(counted, out_dir, "fact_months", attempt)
        checked = write_run(orphan_key_count(written, dates, buyers, products), out_dir, "orphan_keys", attempt)
        orphans = read_stored(spark, out_dir, "orphan_keys", checked).first()["orphan_keys"]
        if orphans:
            raise UnresolvedFactKeys(f"{orphans} facts reference missing dimension keys")
        if stored:
            sales, months = base.tables["fact_sales"].plus(sales), base.tables["fact_months"].plus(months)
        return changed | {"fact_sales": sales, "fact_months": months, "orphan_keys": checked}

    return open_warehouse(spark, out_dir, run_once(spark, out_dir, run, write))


def table_fingerprint(table: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for equal rows in any order."""
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*sorted(table.columns)).cast("decimal(38,0)"))).first())


def open_warehouse(spark: SparkSession, out_dir: str, version: Version) -> Warehouse:
    """The star schema at one version."""
    read = lambda name: read_stored(spark, out_dir, name, version.tables[name])
    tables = {name: read(name) for name in ("dim_date", "dim_customer", "dim_product", "fact_sales")}
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, t in tables.items()]
    summary = reduce(DataFrame.unionByName, counts).join(
        read("orphan_keys").withColumn("table_name", F.lit("fact_sales")), "table_name", "left"
    ).select("table_name", "row_count", F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"))
    return Warehouse(out_dir, version, **tables, fact_months=read("fact_months"), summary=summary)


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a table before and after, and how many only one of the two holds (copies count)."""
    states = before.withColumn("_side", F.lit(0)).unionByName(after.withColumn("_side", F.lit(1)))
    counted = states.groupBy(*before.columns).agg(
        F.count_if(F.col("_side") == 0).alias("_before"), F.count_if(F.col("_side") == 1).alias("_after"))
    return counted.agg(
        F.coalesce(F.sum("_before"), F.lit(0)).alias("rows_first"),
        F.coalesce(F.sum("_after"), F.lit(0)).alias("rows_second"),
        F.coalesce(F.sum(F.abs(F.col("_before") - F.col("_after"))), F.lit(0)).alias("changed_rows"),
    ).select(F.lit(name).alias("table_name"), "rows_first", "rows_second", "changed_rows")


def merge_product_changes(spark: SparkSession, product_changes: DataFrame, out_dir: str, days: int = 90) -> DataFrame:
    """The product dimension, built by merging the changes in batches of ``days`` change days.

    Every batch writes a new version of the table, named after its last day, and
    then its marker; a run that was stopped goes on after the last marker.
    """
    dim = spark.createDataFrame([], PRODUCT_DIMENSION)
    changed = sorted(r[0] for r in product_changes.select(utc_date("changed_at")).distinct().collect())  # one per day
    for at in range(0, len(changed), days):
        first, last = changed[at], changed[at:at + days][-1]
        name = f"dim_product-{last}"
        if not is_committed(spark, out_dir, name):
            batch = product_changes.filter(utc_date("changed_at").between(F.lit(first), F.lit(last)))
            write_table(dims.scd2_merge_days(dim, batch), out_dir, name)
            commit_marker(spark, out_dir, name)
        dim = spark.read.schema(PRODUCT_DIMENSION).parquet(table_path(out_dir, name))
    return dim


INCREMENTAL_COLUMNS = [
    "sale_key", "order_id", "date_key", "product_key", "customer_key", "quantity_sold", "unit_price", "total_amount",
]


def load_fact_days(spark: SparkSession, sales_lines: DataFrame, dim_product: DataFrame, fact_root: str,
                   days: list, tag: str = "batch") -> None:
    """Load the items that arrived on ``days`` (UTC dates of ``received_at``) into the fact table.

    The fact table is partitioned by sale month; a late item lands in the
    month of its sale.  Only the months the batch touches are rewritten: their
    current rows minus this batch's items, plus the batch's facts.
    ``sale_key`` is the item's id, so loading a day again, or loading days in
    any order, gives the same facts.  The loaded days are then recorded.
    """
    from martlake.sources.sinks import overwrite_partitions

    day_lit = [F.lit(d) for d in days]
    batch = sales_lines.withColumn("load_day", utc_date("received_at")).filter(F.col("load_day").isin(*day_lit))
    facts = fact_rows(batch, dim_product).select(
        F.col("order_item_id").alias("sale_key"), *INCREMENTAL_COLUMNS[1:],
        (F.col("date_key") / 100).cast("int").alias("sale_month"),
    )
    months = [r[0] for r in facts.select("sale_month").distinct().collect()]
    if months:
        new = facts
        if _exists(spark, f"{fact_root.rstrip('/')}/facts"):
            current = spark.read.parquet(f"{fact_root.rstrip('/')}/facts").filter(F.col("sale_month").isin(months))
            kept = current.join(facts.select("sale_key"), "sale_key", "left_anti")
            new = kept.select(*facts.columns).unionByName(facts)
        overwrite_partitions(spark, new, f"{fact_root.rstrip('/')}/facts", "sale_month", tag)
    # Record the loaded days; repeated records of a day are harmless.
    spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("append").parquet(
        f"{fact_root.rstrip('/')}/_loaded_days"
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def loaded_days(spark: SparkSession, fact_root: str, days: list) -> list:
    """The subset of ``days`` already loaded (for resuming a run of daily loads)."""
    path = f"{fact_root.rstrip('/')}/_loaded_days"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return []
    done = {r[0] for r in spark.read.parquet(path).distinct().collect()}
    return [d for d in days if d in done]
