"""Named jobs of the shop, each a function of (spark, input_dir) returning a DataFrame.

``input_dir`` holds the input tables as ``<name>.parquet``.  Jobs that need the
cleaning load or the warehouse build them once and reuse the written tables.
They live under the session's ``spark.checkpoint.dir`` in folders keyed by a
fingerprint of the input files (names, sizes, modification times, taken once per
process) and of this package's code, so a later session on unchanged inputs
and code reuses the committed stages instead of recomputing them.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import parse_decimal, parse_mixed_date, parse_whole_number
from martlake.operators import cleaning, reports
from martlake.operators import analytics as _analytics
from martlake.operators import approx as _approx
from martlake.operators import baskets as _baskets
from martlake.operators import catalog as _catalog
from martlake.operators import dimensions as _dims
from martlake.operators import documents as _documents
from martlake.operators import identity as _identity
from martlake.operators import facts as _facts
from martlake.operators import olap as _olap
from martlake.operators import planning as _planning
from martlake.operators import reorders as _reorders
from martlake.plans.warehouse import (
    Warehouse,
    load_warehouse,
    merge_product_changes,
    table_changes,
)
from martlake.operators.constraints import check_constraints as _check_constraints
from martlake.operators.keys import left_join_on_present, number_rows, rank_in_table, with_file_position
from martlake.operators.loads import match_or_insert
from martlake.plans.etl import (
    LoadStopped,
    LoadTables,
    Parents,
    drop_reasons,
    load_parents,
    reject_quarantine,
    run_cleaning_load,
)
from martlake.schemas import RAW_TEXT_COLUMNS
from martlake.session import CODE_FINGERPRINT, input_fingerprint, new_scratch_path, shared_dir, table_path
from martlake.sources.sinks import commit_marker, is_committed, write_table
from martlake.sources.tables import read_input, with_row_id

_LOADS: dict[tuple, LoadTables] = {}


def _key(spark: SparkSession, input_dir: str, what: str) -> tuple:
    return (id(spark), os.path.abspath(input_dir), what)


_FINGERPRINTS: dict[str, str] = {}


def _folder(spark: SparkSession, input_dir: str, what: str) -> str:
    """Output folder of a job step, keyed by the inputs' content and the library code.

    Stages committed there by an earlier run on the same inputs and code are
    reused (see ``plans.etl``); any change of either gives a new folder.
    """
    d = os.path.abspath(input_dir) if "://" not in input_dir else input_dir
    if d not in _FINGERPRINTS:
        _FINGERPRINTS[d] = input_fingerprint(spark, d)
    h = hashlib.sha1(f"{_FINGERPRINTS[d]}|{CODE_FINGERPRINT}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{what}-{h}"


def _exports(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return [read_input(spark, input_dir, name) for name in ("raw_customers", "raw_products", "raw_sales", "stored_customers")]


def cleaning_load(spark: SparkSession, input_dir: str) -> LoadTables:
    """Run the cleaning load of ``input_dir`` once per session and return its tables."""
    k = _key(spark, input_dir, "load")
    if k not in _LOADS:
        _LOADS[k] = run_cleaning_load(spark, *_exports(spark, input_dir), _folder(spark, input_dir, "load"))
    return _LOADS[k]


def sales_parents(spark: SparkSession, input_dir: str) -> Parents:
    """The loaded customers and products of ``input_dir``, without loading its sales."""
    return load_parents(spark, *_exports(spark, input_dir), _folder(spark, input_dir, "load"))


# ---------------------------------------------------------------- scans and cleaning


def raw_sales_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales lines with their file-order rank ``seq`` and a well-formedness flag.

    Malformed lines are also written to a quarantine folder beside the scratch
    tables.
    """
    raw = with_row_id(read_input(spark, input_dir, "raw_sales"))
    valid = (
        F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
        & parse_whole_number("quantity").isNotNull() & parse_decimal("unit_price").isNotNull()
        & parse_mixed_date("transaction_date").isNotNull()
    )
    scanned = rank_in_table(raw, ["source_file", "line_number"], "seq").withColumn("valid", F.coalesce(valid, F.lit(False)))
    scanned.filter(~F.col("valid")).drop("_rid").write.mode("overwrite").parquet(
        _folder(spark, input_dir, "raw_sales_quarantine")
    )
    return scanned.select(
        "transaction_id", "customer_id", "product_id", "quantity", "unit_price", "transaction_date", "status",
        "received_at", "source_file", "line_number", F.col("seq").cast("bigint"), "valid",
    )


def normalize_missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every missing-value token of the raw exports; the exports are written anew with NULL in its place."""
    folder = new_scratch_path(spark, "exports-with-nulls")
    found = []
    for source, columns in RAW_TEXT_COLUMNS.items():
        raw = read_input(spark, input_dir, f"raw_{source}")
        write_table(cleaning.normalize_nulls(raw, columns), folder, f"raw_{source}")
        found.append(cleaning.missing_value_tokens(raw, source))
    return found[0].unionByName(found[1]).unionByName(found[2])


def standardize_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.standardize_dates(read_input(spark, input_dir, "raw_sales"))


def standardize_phones(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.standardize_phones(read_input(spark, input_dir, "raw_customers"))


def standardize_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.standardize_categories(read_input(spark, input_dir, "raw_products"))


def dedup_exact_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.dedup_exact_sales(read_input(spark, input_dir, "raw_sales"))


def dedup_customers_by_email(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.dedup_customers_by_email(read_input(spark, input_dir, "raw_customers"))


# ---------------------------------------------------------------- keys


def insert_if_absent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw customers with an email, split into new ones and ones already stored."""
    rows = with_file_position(read_input(spark, input_dir, "raw_customers")).filter(F.col("email").isNotNull())
    out = match_or_insert(rows, read_input(spark, input_dir, "stored_customers"))
    return out.select(
        "source_file", "line_number", "customer_id", "email", F.col("match").alias("outcome"), "customer_key"
    )


def drop_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every sales line with the parent it lacks ('customer', 'product', 'both') or NULL."""
    load = sales_parents(spark, input_dir)
    raw = read_input(spark, input_dir, "raw_sales")
    known_c = load.customer_key_map.select(F.col("source_customer_id").alias("customer_id"), F.lit(True).alias("_kc"))
    known_p = load.product_key_map.select(F.col("source_product_id").alias("product_id"), F.lit(True).alias("_kp"))
    r = left_join_on_present(left_join_on_present(raw, known_c, "customer_id"), known_p, "product_id")
    kc, kp = F.col("_kc").isNotNull(), F.col("_kp").isNotNull()
    missing = F.when(kc & kp, F.lit(None).cast("string")).when(kp, "customer").when(kc, "product").otherwise("both")
    return r.select("source_file", "line_number", "customer_id", "product_id", missing.alias("missing_parent"))


def assign_surrogate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dense product keys in order of first appearance in the export."""
    raw = with_row_id(read_input(spark, input_dir, "raw_products"))
    ranked = rank_in_table(raw, ["source_file", "line_number"], "seq")
    firsts = ranked.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.min("seq").alias("first_seen"))
    return number_rows(firsts, ["first_seen", "product_id"], "product_key").select(
        "product_id", F.col("first_seen").cast("bigint"), "product_key"
    )


# ---------------------------------------------------------------- the cleaning load


def build_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning_load(spark, input_dir).orders.select(
        "order_id", "transaction_id", "customer_id", "order_date", "total_amount", "status", "line_count"
    )


def etl_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning_load(spark, input_dir).customers


def etl_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning_load(spark, input_dir).products


def etl_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning_load(spark, input_dir).sales_lines.select(
        "order_item_id", "order_id", "transaction_id", "customer_id", "product_id", "order_date", "quantity",
        "unit_price", "subtotal", "order_total", "status",
    )


def etl_run(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning_load(spark, input_dir).report


def etl_drop_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    return drop_reasons(cleaning_load(spark, input_dir).counts)


def etl_reject_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    return reject_quarantine(cleaning_load(spark, input_dir).outcomes)


def etl_second_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report of loading the same exports again onto the first load's tables."""
    first = cleaning_load(spark, input_dir)
    k = _key(spark, input_dir, "second")
    if k not in _LOADS:
        _LOADS[k] = run_cleaning_load(
            spark,
            read_input(spark, input_dir, "raw_customers"),
            read_input(spark, input_dir, "raw_products"),
            read_input(spark, input_dir, "raw_sales"),
            first.customers,
            first.root,
            run="second",
        )
    return _LOADS[k].report


def etl_restart_after_stop(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order items of a load stopped after each stage in turn and resumed each time."""
    folder = _folder(spark, input_dir, "restarted-load")
    args = [
        read_input(spark, input_dir, "raw_customers"),
        read_input(spark, input_dir, "raw_products"),
        read_input(spark, input_dir, "raw_sales"),
        read_input(spark, input_dir, "stored_customers"),
        folder,
    ]
    for stage in ("customers", "products", "sales"):
        try:
            run_cleaning_load(spark, *args, stop_after=stage)
        except LoadStopped:
            pass
    done = run_cleaning_load(spark, *args)
    return done.sales_lines.select(
        "order_item_id", "order_id", "transaction_id", "customer_id", "product_id", "order_date", "quantity",
        "unit_price", "subtotal", "order_total", "status",
    )


def check_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    load = cleaning_load(spark, input_dir)
    orders = load.orders.select("order_id", "customer_id", "order_date", "total_amount", "status")
    return _check_constraints(
        {"customers": load.customers, "products": load.products, "orders": orders, "order_items": load.order_items}
    )


def database_scan(spark: SparkSession, input_dir: str, jdbc_url: str | None = None,
                  num_partitions: int = 8) -> DataFrame:
    """The stored customer table, read in parallel.

    With ``jdbc_url`` the table is read from the database in ``num_partitions``
    key-range queries; otherwise from its Parquet export in ``input_dir``.
    """
    if jdbc_url:
        from martlake.sources.jdbc import read_jdbc_partitioned

        return read_jdbc_partitioned(spark, jdbc_url, "stored_customers", "customer_id", num_partitions)
    return read_input(spark, input_dir, "stored_customers")


def order_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders as nested documents, written as JSON lines and read back."""
    load = cleaning_load(spark, input_dir)
    documents = _documents.order_documents(load.orders, load.order_items, load.customers, load.products)
    folder = new_scratch_path(spark, "order-documents")
    documents.write.json(folder)
    return spark.read.schema(documents.schema).json(folder)


# ---------------------------------------------------------------- reports on the normalized tables


def customer_purchase_history(spark: SparkSession, input_dir: str) -> DataFrame:
    load = cleaning_load(spark, input_dir)
    return reports.customer_purchase_history(load.customers, load.orders, load.order_items)


def category_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    load = cleaning_load(spark, input_dir)
    return reports.category_sales(load.products, load.order_items)


def monthly_sales_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.monthly_sales_trend(cleaning_load(spark, input_dir).orders)


# ---------------------------------------------------------------- the warehouse


_WAREHOUSES: dict[tuple, Warehouse] = {}


def warehouse(spark: SparkSession, input_dir: str) -> Warehouse:
    """Build the star schema of ``input_dir`` once per session and return its tables."""
    k = _key(spark, input_dir, "warehouse")
    if k not in _WAREHOUSES:
        load = cleaning_load(spark, input_dir)
        _WAREHOUSES[k] = load_warehouse(
            spark, load.orders, load.customers, load.customer_key_map, load.sales_lines,
            read_input(spark, input_dir, "product_changes"), read_input(spark, input_dir, "customer_changes"),
            read_input(spark, input_dir, "city_states"), _folder(spark, input_dir, "warehouse"),
            dim_product=_dim_product(spark, input_dir),
        )
    return _WAREHOUSES[k]


def _dim_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """The product dimension, which needs the product changes only; written once."""
    folder = _folder(spark, input_dir, "dim-product")
    if not is_committed(spark, folder, "dim_product"):
        write_table(_dims.scd2_merge(read_input(spark, input_dir, "product_changes")), folder, "dim_product")
        commit_marker(spark, folder, "dim_product")
    return spark.read.parquet(table_path(folder, "dim_product"))


def build_dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    return _dims.build_dim_date(cleaning_load(spark, input_dir).orders)


def build_dim_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    load = sales_parents(spark, input_dir)
    return _dims.build_dim_customer(load.customers, load.customer_key_map, read_input(spark, input_dir, "city_states"))


def scd1_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """The customer dimension after its changes, written as a new version of the table."""
    merged = _dims.scd1_merge(
        build_dim_customer(spark, input_dir), read_input(spark, input_dir, "customer_changes"),
        read_input(spark, input_dir, "city_states"),
    )
    return write_table(merged, new_scratch_path(spark, "dim-customer-version"), "dim_customer")


def scd2_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    return _dim_product(spark, input_dir)


def dim_product_incremental_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """The product dimension merged batch by batch; a key never changes once it is given."""
    return merge_product_changes(
        spark, read_input(spark, input_dir, "product_changes"), _folder(spark, input_dir, "dim-product-merged")
    )


def scd2_point_in_time(spark: SparkSession, input_dir: str) -> DataFrame:
    lines = cleaning_load(spark, input_dir).sales_lines
    linked = _dims.link_versions(lines, _dim_product(spark, input_dir))
    return linked.select(
        "order_item_id", F.col("source_product_id").alias("product_id"), "order_date",
        F.col("version_key").alias("product_key"),
    )


def build_fact_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse(spark, input_dir).fact_sales.select(*_facts.FACT_COLUMNS)


def fact_load_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    return _facts.fact_load_rejects(cleaning_load(spark, input_dir).sales_lines, _dim_product(spark, input_dir))


def warehouse_build(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse(spark, input_dir).summary


def warehouse_rerun(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the warehouse again onto its own tables and count the rows that changed (none should)."""
    first, load = warehouse(spark, input_dir), cleaning_load(spark, input_dir)
    second = load_warehouse(
        spark, load.orders, load.customers, load.customer_key_map, load.sales_lines,
        read_input(spark, input_dir, "product_changes"), read_input(spark, input_dir, "customer_changes"),
        read_input(spark, input_dir, "city_states"), first.root, run="second",
    )
    tables = ("dim_date", "dim_customer", "dim_product", "fact_sales")
    return reduce(DataFrame.unionByName, [table_changes(n, getattr(first, n), getattr(second, n)) for n in tables])


def product_version_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revenue and units per product version, each sale linked to the version of its date."""
    dim = _dim_product(spark, input_dir)
    linked = _dims.link_versions(cleaning_load(spark, input_dir).sales_lines, dim).filter(F.col("version_key").isNotNull())
    per_version = linked.groupBy(F.col("version_key").alias("product_key")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("subtotal").cast("decimal(22,2)").alias("revenue"),
    )
    return per_version.join(dim.select("product_key", "product_id", "unit_price", "effective_start_date"), "product_key").select(
        "product_key", "product_id", "unit_price", "effective_start_date", "items", "units", "revenue"
    )


def monthly_drilldown(spark: SparkSession, input_dir: str) -> DataFrame:
    w = warehouse(spark, input_dir)
    return _olap.monthly_drilldown(w.fact_sales, w.dim_date)


def top_products(spark: SparkSession, input_dir: str) -> DataFrame:
    w = warehouse(spark, input_dir)
    return _olap.top_products(w.fact_sales, w.dim_product)


def customer_value_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    return _olap.customer_value_segments(warehouse(spark, input_dir).fact_sales)


def quarter_category_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    w = warehouse(spark, input_dir)
    return _olap.quarter_category_revenue(w.fact_sales, w.dim_date, w.dim_product)


def rollup_date_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    w = warehouse(spark, input_dir)
    return _olap.rollup_date_hierarchy(w.fact_sales, w.dim_date)


def rollup_geography(spark: SparkSession, input_dir: str) -> DataFrame:
    w = warehouse(spark, input_dir)
    return _olap.rollup_geography(w.fact_sales, w.dim_customer)


def star_slice_weekday_category(spark: SparkSession, input_dir: str) -> DataFrame:
    w = warehouse(spark, input_dir)
    return _olap.star_slice_weekday_category(w.fact_sales, w.dim_date, w.dim_product)


# ---------------------------------------------------------------- the product catalog


def _docs(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "product_docs")


def catalog_with_new_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """The catalog after appending the new reviews, written as a new table version."""
    k = _key(spark, input_dir, "catalog")
    if k not in _CATALOGS:
        path = _folder(spark, input_dir, "catalog-v2")
        if not is_committed(spark, path, "catalog"):
            appended = _catalog.append_reviews(_docs(spark, input_dir), read_input(spark, input_dir, "new_reviews"))
            appended.write.mode("overwrite").parquet(path)
            commit_marker(spark, path, "catalog")
        _CATALOGS[k] = spark.read.parquet(path)
    return _CATALOGS[k]


_CATALOGS: dict[tuple, DataFrame] = {}


def catalog_import(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents summarized and shape-checked; the full documents are written as the catalog table."""
    docs = _docs(spark, input_dir)
    docs.write.mode("overwrite").parquet(_folder(spark, input_dir, "catalog-v1"))
    return _catalog.catalog_import(docs)


def catalog_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    return _catalog.catalog_filter(_docs(spark, input_dir))


def catalog_avg_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    return _catalog.catalog_avg_rating(_docs(spark, input_dir))


def catalog_append_review(spark: SparkSession, input_dir: str) -> DataFrame:
    return catalog_with_new_reviews(spark, input_dir).select("product_id", "reviews")


def catalog_last_review(spark: SparkSession, input_dir: str) -> DataFrame:
    return _catalog.last_reviews(catalog_with_new_reviews(spark, input_dir), n=1)


def catalog_category_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    return _catalog.category_prices(catalog_with_new_reviews(spark, input_dir))


def catalog_brand_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return _catalog.brand_summary(_docs(spark, input_dir))


def catalog_spec_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return _catalog.spec_keys(_docs(spark, input_dir))


def catalog_rating_vs_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return _catalog.rating_vs_sales(_docs(spark, input_dir), cleaning_load(spark, input_dir).sales_lines)


def catalog_review_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    return _catalog.review_activity(_docs(spark, input_dir))


def review_word_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """What customers praise or complain about: the mean rating of reviews by the words they use."""
    return _catalog.review_word_ratings(_docs(spark, input_dir))


def brand_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return _catalog.brand_sales(_docs(spark, input_dir), cleaning_load(spark, input_dir).sales_lines)


# ---------------------------------------------------------------- customer and sales analytics


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analytics.cohort_retention(cleaning_load(spark, input_dir).orders)


def customer_order_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analytics.customer_order_gaps(cleaning_load(spark, input_dir).orders)


def repeat_customer_share(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analytics.repeat_customer_share(cleaning_load(spark, input_dir).orders)


def customer_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analytics.customer_concentration(cleaning_load(spark, input_dir).sales_lines)


def late_arrival_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analytics.late_arrival_report(read_input(spark, input_dir, "raw_sales"))


def source_status_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analytics.source_status_report(cleaning_load(spark, input_dir).sales_lines)


def price_change_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analytics.price_change_effect(cleaning_load(spark, input_dir).sales_lines, _dim_product(spark, input_dir))


def discount_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Discounts that customers got on the list price of the day, per month and category."""
    dim = _dim_product(spark, input_dir)
    return _analytics.discount_analysis(_dims.link_versions(cleaning_load(spark, input_dir).sales_lines, dim), dim)


def customer_segment_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    load = cleaning_load(spark, input_dir)
    return _analytics.customer_segment_labels(load.customers, load.orders)


def reorder_likelihood(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each customer's chance to order again within 90 days."""
    return _reorders.reorder_likelihood(cleaning_load(spark, input_dir).orders)


def monthly_revenue_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analytics.monthly_revenue_forecast(cleaning_load(spark, input_dir).orders)


def approx_distinct_customers_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    return _approx.approx_distinct_customers_monthly(cleaning_load(spark, input_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return _approx.approx_order_value_quantiles(cleaning_load(spark, input_dir).orders)


def approx_top_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return _approx.top_products_by_units(cleaning_load(spark, input_dir).sales_lines)


def market_basket_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    return _baskets.market_basket_pairs(cleaning_load(spark, input_dir).sales_lines)


def cross_sell_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    return _planning.cross_sell_suggestions(
        cleaning_load(spark, input_dir).sales_lines, market_basket_pairs(spark, input_dir)
    )


def stock_cover(spark: SparkSession, input_dir: str) -> DataFrame:
    load = cleaning_load(spark, input_dir)
    return _planning.stock_cover(load.products, load.sales_lines)


def region_brand_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    w = warehouse(spark, input_dir)
    return _planning.region_brand_trend(w.fact_sales, w.dim_customer, w.dim_product, _docs(spark, input_dir))


def product_source_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    load = sales_parents(spark, input_dir)
    return _planning.product_source_comparison(
        load.products, load.product_key_map, _docs(spark, input_dir), _dim_product(spark, input_dir)
    )


def email_variant_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    return _identity.email_variant_groups(
        read_input(spark, input_dir, "raw_customers"), read_input(spark, input_dir, "stored_customers")
    )


def _ranked_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = with_row_id(read_input(spark, input_dir, "raw_customers"))
    return rank_in_table(raw, ["source_file", "line_number"], "seq")


def customer_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    return _identity.customer_identity_clusters(_ranked_customers(spark, input_dir))


def merge_duplicate_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """One record per person with all their sales; the merged table and the map from customer ids are written."""
    load, folder = sales_parents(spark, input_dir), new_scratch_path(spark, "merged-customers")
    ranked = _ranked_customers(spark, input_dir)
    persons = write_table(_identity.person_ids(ranked, _identity.customer_identity_clusters(ranked)), folder, "person_ids")
    sales = _identity.sales_of_persons(
        read_input(spark, input_dir, "raw_sales"), persons, load.product_key_map, load.customer_key_map)
    count, amount = lambda name: F.coalesce(name, F.lit(0)).alias(name), lambda name: F.coalesce(name, F.lit(0)).cast("decimal(22,2)").alias(name)
    merged = _identity.merged_customers(ranked, persons).join(sales, "person_id", "left").select(
        "person_id", "source_ids", "first_name", "last_name", "email", "phone", "city", "registration_date",
        count("lines"), amount("revenue"), count("recovered_lines"), amount("recovered_revenue"))
    return write_table(merged, folder, "customers")


def fact_incremental_load(spark: SparkSession, input_dir: str, batches: int = 4) -> DataFrame:
    """Facts built by daily loads of newly arrived items, in batches of days.

    The arrival days (one per calendar day, a small list) are split into
    ``batches`` groups loaded newest first; the first group is then loaded a
    second time, which changes nothing.  Days already recorded as loaded are
    skipped when the job is run again.
    """
    from martlake.operators.catalog import utc_date
    from martlake.plans.warehouse import INCREMENTAL_COLUMNS, load_fact_days, loaded_days

    lines = cleaning_load(spark, input_dir).sales_lines
    dim = _dim_product(spark, input_dir)
    root = _folder(spark, input_dir, "fact-incremental")
    days = sorted(r[0] for r in lines.select(utc_date("received_at").alias("d")).distinct().collect())
    groups = [days[i::batches] for i in range(batches)][::-1]
    for i, g in enumerate(groups):
        done = set(loaded_days(spark, root, g))
        todo = [d for d in g if d not in done]
        if todo:
            load_fact_days(spark, lines, dim, root, todo, tag=f"batch-{i}")
    if groups and groups[0]:
        load_fact_days(spark, lines, dim, root, groups[0], tag="reload-0")
    return spark.read.parquet(f"{root}/facts").select(*INCREMENTAL_COLUMNS)


def rollup_product_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales totals over the product hierarchy: category, subcategory, product version."""
    w = warehouse(spark, input_dir)
    return _olap.rollup_product_hierarchy(w.fact_sales, w.dim_product)
