"""The cleaning load: customers, then products, then sales, then the report.

The load's tables grow by runs (see ``sources.versions``): each run writes only its new
rows, and all of its tables appear at once when it is complete.  Within a run, each stage
writes its tables and then a commit marker.  Started again, the run skips committed
stages and overwrites whatever an unfinished one left behind, so a stopped and resumed run
ends with exactly the tables of an uninterrupted one.  All keys are deterministic functions
of the inputs and of the tables that the run started from.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martlake.operators.loads import (
    CUSTOMER_REASONS,
    PRODUCT_REASONS,
    SALES_REASONS,
    load_customers,
    load_products,
    load_sales,
    raw_row_json,
)
from martlake.operators.cleaning import normalize_nulls
from martlake.schemas import RAW_TEXT_COLUMNS
from martlake.sources.csv_text import read_csv_text
from martlake.sources.sinks import commit_marker, is_committed
from martlake.sources.versions import (
    StoredTable, Version, read_stored, run_once, stored_run, version_of_run, write_run,
)

SOURCES = ("customers", "products", "sales")

# Reasons listed in the drop counts even when nothing was dropped for them.
ALWAYS_REPORTED = {"customers": "missing_email", "products": "missing_price", "sales": "orphan_record_missing_parent"}
REASONS = {"customers": CUSTOMER_REASONS, "products": PRODUCT_REASONS, "sales": SALES_REASONS}

# Tables that runs append to; the others describe one run.
GROWING = ("customers", "products", "orders", "order_items")
COUNTS = ("source string, records_read long, duplicates_removed long, missing_filled long, existing_matched long,"
          " records_loaded long, dropped map<string, long>")


class LoadStopped(Exception):
    """Raised when a load was asked to stop after a given stage."""


@dataclass
class LoadTables:
    """The tables as one run of the cleaning load left them.

    ``customers``, ``products``, ``orders`` and ``order_items`` hold the rows of all runs so far.
    """

    root: str
    version: Version
    customers: DataFrame
    customer_key_map: DataFrame
    products: DataFrame
    product_key_map: DataFrame
    orders: DataFrame
    order_items: DataFrame
    sales_lines: DataFrame
    outcomes: DataFrame
    counts: DataFrame
    report: DataFrame


@dataclass
class Parents:
    """What sales refer to: the loaded customers and products, and the keys of their source ids."""

    customers: DataFrame
    customer_key_map: DataFrame
    products: DataFrame
    product_key_map: DataFrame


def _outcomes(tagged: DataFrame, source: str) -> DataFrame:
    return tagged.select(
        F.lit(source).alias("source"), "source_file", "line_number", "outcome", "filled",
        raw_row_json(source).alias("raw_row"),
    )


def write_outcomes(tagged: DataFrame, source: str, root: str, run: str) -> None:
    """Write the outcome of every raw row, and count the outcomes while they are written."""
    o, counted = F.col("outcome"), Observation()
    observed = _outcomes(tagged, source).observe(
        counted,
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(o == "duplicate").alias("duplicates_removed"),
        F.count_if("filled").alias("missing_filled"),
        F.count_if(o == "existing").alias("existing_matched"),
        F.count_if(o.isNull()).alias("records_loaded"),
        *[F.count_if(o == reason).alias(reason) for reason in REASONS[source]],
    )
    write_run(observed, root, f"outcomes_{source}", run)
    counts = dict(counted.get)
    dropped = {reason: counts.pop(reason) for reason in REASONS[source]}
    row = {"source": source, **counts, "dropped": dropped}
    write_run(tagged.sparkSession.createDataFrame([row], COUNTS), root, f"counts_{source}", run)


def quality_report(counts: DataFrame) -> DataFrame:
    """Per-source counters: read, duplicates, filled, dropped, existing, loaded.

    Law: read = duplicates + dropped + existing + loaded.
    """
    dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda total, rows: total + rows)
    rate = F.round(F.try_divide(F.col("records_loaded").cast("decimal(20,0)") * 100, F.col("records_read")), 2)
    return counts.withColumn("records_dropped", dropped).select(
        "source", "records_read", "duplicates_removed", "missing_filled", "records_dropped",
        "existing_matched", "records_loaded",
        (F.col("missing_filled") + F.col("records_dropped")).alias("issues_handled"),
        rate.cast("decimal(5,2)").alias("success_rate"),
    )


def drop_reasons(counts: DataFrame) -> DataFrame:
    """Rejected rows per (source, reason); three core reasons appear even at zero."""
    always = F.lit(False)
    for source, reason in ALWAYS_REPORTED.items():
        always |= (F.col("source") == source) & (F.col("reason") == reason)
    return counts.select("source", F.explode("dropped").alias("reason", "rows_dropped")).where(
        always | (F.col("rows_dropped") > 0))


def reject_quarantine(outcomes: DataFrame) -> DataFrame:
    """Every raw row that was not loaded, with its outcome and original text."""
    return outcomes.filter(F.col("outcome").isNotNull()).select(
        "source", "source_file", "line_number", "outcome", "raw_row"
    )


def run_cleaning_load(
    spark: SparkSession,
    raw_customers: DataFrame,
    raw_products: DataFrame,
    raw_sales: DataFrame,
    stored_customers: DataFrame,
    out_dir: str,
    *,
    run: str = "first",
    stop_after: str | None = None,
) -> LoadTables:
    """Run (or resume) the cleaning load ``run`` onto the tables in ``out_dir``.

    The first run starts from ``stored_customers``.  A later one adds to the tables there:
    their customers act as the stored ones, and products, orders and items get keys after
    the largest so far.  A run that is complete isn't repeated.  If another run is published
    in the meantime, this one starts again from its tables.
    ``stop_after`` ends the run after that stage has committed (raising
    :class:`LoadStopped`); running again resumes with the next stage.
    """
    write = lambda base: _run_onto(
        spark, base, raw_customers, raw_products, raw_sales, stored_customers, out_dir, run, stop_after)
    return open_load(spark, out_dir, run_once(spark, out_dir, run, write))


def _run_onto(spark: SparkSession, base: Version, raw_customers: DataFrame, raw_products: DataFrame, raw_sales: DataFrame,
              stored_customers: DataFrame, out_dir: str, run: str, stop_after: str | None) -> dict[str, StoredTable]:
    """One attempt of a run on the tables of ``base``; its folders are named after both."""
    attempt = f"{run}-on-{base.number}"
    earlier = {name: read_stored(spark, out_dir, name, base.tables[name]) for name in GROWING if base.number}
    largest = lambda name, key: _max(earlier[name], key) if earlier else 0
    own = lambda name: read_stored(spark, out_dir, name, stored_run(spark, out_dir, name, attempt))

    def begun(stage: str) -> bool:
        return not is_committed(spark, out_dir, f"{attempt}.{stage}")

    def done(stage: str) -> None:
        commit_marker(spark, out_dir, f"{attempt}.{stage}")
        if stop_after == stage:
            raise LoadStopped(stage)

    if begun("customers"):
        c = load_customers(raw_customers, earlier.get("customers", stored_customers))
        write_run(c.inserted if earlier else c.table, out_dir, "customers", attempt)
        write_run(c.key_map, out_dir, "customer_key_map", attempt)
        write_outcomes(c.tagged, "customers", out_dir, attempt)
        done("customers")
    if begun("products"):
        p = load_products(raw_products, key_base=largest("products", "product_id"))
        write_run(p.table, out_dir, "products", attempt)
        write_run(p.key_map, out_dir, "product_key_map", attempt)
        write_outcomes(p.tagged, "products", out_dir, attempt)
        done("products")
    if begun("sales"):
        s = load_sales(raw_sales, own("customer_key_map"), own("product_key_map"),
                       order_base=largest("orders", "order_id"), item_base=largest("order_items", "order_item_id"))
        write_run(s.lines, out_dir, "sales_lines", attempt)
        write_run(s.orders, out_dir, "orders", attempt)
        write_run(own("sales_lines").select(s.order_items.columns), out_dir, "order_items", attempt)
        write_outcomes(s.tagged, "sales", out_dir, attempt)
        done("sales")
    if begun("report"):
        counts = own("counts_customers").unionByName(own("counts_products")).unionByName(own("counts_sales"))
        write_run(counts, out_dir, "counts", attempt)
        write_run(quality_report(counts), out_dir, "quality_report", attempt)
        done("report")
    names = [*GROWING, "customer_key_map", "product_key_map", "sales_lines", "counts", "quality_report",
             *[f"outcomes_{source}" for source in SOURCES]]
    written = {name: stored_run(spark, out_dir, name, attempt) for name in names}
    grown = {name: base.tables[name].plus(written[name]) for name in GROWING if earlier}
    return written | grown


def open_load(spark: SparkSession, out_dir: str, version: Version) -> LoadTables:
    """The tables of the cleaning load at one version."""
    read = lambda name: read_stored(spark, out_dir, name, version.tables[name])
    return LoadTables(
        out_dir, version, read("customers"), read("customer_key_map"), read("products"), read("product_key_map"),
        read("orders"), read("order_items"), read("sales_lines"),
        outcomes=read("outcomes_customers").unionByName(read("outcomes_products")).unionByName(read("outcomes_sales")),
        counts=read("counts"), report=read("quality_report"),
    )


def load_parents(spark: SparkSession, raw_customers: DataFrame, raw_products: DataFrame, raw_sales: DataFrame,
                 stored_customers: DataFrame, out_dir: str) -> Parents:
    """The customers and products of the first cleaning load, for jobs that don't need its sales.

    Only the stages that make them are run, if they haven't been; :func:`run_cleaning_load` with the
    same arguments goes on from there.
    """
    run, names = "first", [field.name for field in fields(Parents)]
    version = version_of_run(spark, out_dir, run)
    if version:
        return Parents(*[read_stored(spark, out_dir, name, version.tables[name]) for name in names])
    attempt = f"{run}-on-0"
    if not is_committed(spark, out_dir, f"{attempt}.products"):
        try:
            run_cleaning_load(
                spark, raw_customers, raw_products, raw_sales, stored_customers, out_dir, run=run, stop_after="products")
        except LoadStopped:
            pass
    return Parents(*[read_stored(spark, out_dir, name, stored_run(spark, out_dir, name, attempt)) for name in names])


def _max(df: DataFrame, col: str) -> int:
    return int(df.agg(F.max(col)).first()[0] or 0)


def load_csv_exports(spark: SparkSession, csv_dir: str, stored_customers: DataFrame, out_dir: str) -> LoadTables:
    """Run the cleaning load on CSV files in the folders ``customers``, ``products`` and ``sales`` of ``csv_dir``.

    Fields that hold a missing-value token are NULL; all other text is kept as it is.
    """
    raw = [
        normalize_nulls(read_csv_text(spark, f"{csv_dir.rstrip('/')}/{source}", RAW_TEXT_COLUMNS[source]), RAW_TEXT_COLUMNS[source])
        for source in SOURCES
    ]
    return run_cleaning_load(spark, *raw, stored_customers, out_dir)
