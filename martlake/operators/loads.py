"""The cleaning loads: customers, products and sales lines into normalized tables.

Every raw row is tagged with its ``outcome`` -- NULL when it is loaded, else
``duplicate``, ``existing`` or a drop reason -- so the loaded tables, the
quality report, the per-reason counts and the quarantine of rejected rows are
all projections of one tagged frame and always reconcile.

Check order per source (a row counts under the first failing check):

* customers: duplicate email → ``missing_email`` → ``existing`` (email already
  stored or loaded earlier in the batch, ignoring case and accents)
* products: duplicate id → ``missing_category`` → ``missing_price``
* sales: exact copy → ``orphan_record_missing_parent`` →
  ``invalid_transaction_date`` → ``missing_transaction_id`` →
  ``invalid_quantity`` → ``invalid_price`` → ``oversize_amount`` (quantity times
  price doesn't fit the money column)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions import (
    clean_phone,
    email_match_key,
    numeric_text_key,
    parse_mixed_date,
    parse_money,
    parse_whole_number,
    title_case,
)
from martlake.operators.cleaning import sales_copy_key
from martlake.operators.keys import FILE_ORDER, flag_first, in_slices, number_rows, with_file_position
from martlake.schemas import RAW_TEXT_COLUMNS
from martlake.session import materialize

SALES_REASONS = (
    "orphan_record_missing_parent",
    "invalid_transaction_date",
    "missing_transaction_id",
    "invalid_quantity",
    "invalid_price",
    "oversize_amount",
)
PRODUCT_REASONS = ("missing_category", "missing_price")
CUSTOMER_REASONS = ("missing_email",)

# Status every loaded order receives; the source status is kept apart.
LOADED_ORDER_STATUS = "Completed"


def raw_row_json(source: str) -> F.Column:
    """The original text columns of a raw row as one JSON object text."""
    cols = RAW_TEXT_COLUMNS[source]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def _max_key(df: DataFrame, col: str) -> int:
    """Largest value of a key column (0 for an empty table); one aggregate row."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def match_or_insert(rows: DataFrame, stored_customers: DataFrame, email_col: str = "email") -> DataFrame:
    """Match rows to stored customers by email, else number them as new customers.

    Emails are equal when they match ignoring case and accents (spaces count).
    A row is ``existing`` when its email equals a stored email or that of an
    earlier ``new`` row in file order, and takes that customer's key;
    otherwise it is ``new`` with key ``max(stored id) + its rank among new rows``.
    Adds ``match`` ('new' or 'existing') and ``customer_key``.
    """
    r = rows.withColumn("_m", email_match_key(email_col))
    stored_keys = stored_customers.groupBy(email_match_key("email").alias("_m")).agg(
        F.min("customer_id").alias("_stored_key")
    )
    s = r.join(stored_keys, "_m", "left")
    unmatched = flag_first(s.filter(F.col("_stored_key").isNull()), ["_m"], flag="_is_new")
    base = _max_key(stored_customers, "customer_id")
    new_rows = number_rows(unmatched.filter("_is_new").drop("_is_new"), list(FILE_ORDER), "customer_key", start=base + 1)
    new_keys = new_rows.select("_m", F.col("customer_key").alias("_batch_key"))
    later = (
        unmatched.filter(~F.col("_is_new")).drop("_is_new")
        .join(new_keys, "_m", "left")
        .withColumn("customer_key", F.col("_batch_key"))
        .drop("_batch_key")
        .withColumn("match", F.lit("existing"))
    )
    matched = (
        s.filter(F.col("_stored_key").isNotNull())
        .withColumn("customer_key", F.col("_stored_key"))
        .withColumn("match", F.lit("existing"))
    )
    cols = rows.columns + ["customer_key", "match"]
    return (
        matched.select(*cols)
        .unionByName(later.select(*cols))
        .unionByName(new_rows.withColumn("match", F.lit("new")).select(*cols))
    )


@dataclass
class CustomerLoad:
    tagged: DataFrame      # every raw row with outcome, cleaned values and customer_key
    table: DataFrame       # stored customers plus inserted ones
    inserted: DataFrame    # the new ones only
    key_map: DataFrame     # source_customer_id -> customer_id


def load_customers(raw_customers: DataFrame, stored_customers: DataFrame) -> CustomerLoad:
    """Clean the customer export and insert customers whose email is new.

    1. keep the first row per exact email (all missing emails are one value);
    2. drop the remaining row without an email;
    3. phone to ``+91-`` form, registration date parsed (NULL counts as filled);
    4. a row whose email matches a stored email or one inserted earlier in this
       batch, ignoring case and accents, is ``existing`` and maps to that key;
    5. new rows get ``max(stored id) + 1, 2, …`` in file order.
    """
    r = flag_first(with_file_position(raw_customers), ["email"])
    r = r.withColumn(
        "outcome",
        F.when(~F.col("_is_first"), F.lit("duplicate")).when(F.col("email").isNull(), F.lit("missing_email")),
    ).withColumn("clean_phone", clean_phone("phone")).withColumn(
        "clean_registration_date", parse_mixed_date("registration_date")
    ).withColumn(
        "filled", F.col("outcome").isNull() & F.col("clean_registration_date").isNull()
    )
    r = materialize(r.drop("_is_first"), "customers_tagged")

    survivors = r.filter(F.col("outcome").isNull())
    others = r.filter(F.col("outcome").isNotNull()).withColumn("customer_key", F.lit(None).cast("bigint"))
    matched = match_or_insert(survivors, stored_customers).withColumn(
        "outcome", F.when(F.col("match") == "existing", F.lit("existing"))
    ).drop("match")
    tagged = materialize(others.unionByName(matched.select(*others.columns)), "customers_outcome")
    inserted = tagged.filter(F.col("outcome").isNull()).select(
        F.col("customer_key").alias("customer_id"), "first_name", "last_name", "email",
        F.col("clean_phone").alias("phone"), "city", F.col("clean_registration_date").alias("registration_date"),
    )
    table = stored_customers.select(*inserted.columns).unionByName(inserted)
    key_map = (
        tagged.filter(F.col("customer_key").isNotNull())
        .groupBy(F.col("customer_id").alias("source_customer_id"))
        .agg(F.max_by("customer_key", "_pos").alias("customer_id"))
    )
    return CustomerLoad(tagged=tagged, table=table, inserted=inserted, key_map=key_map)


@dataclass
class ProductLoad:
    tagged: DataFrame
    table: DataFrame
    key_map: DataFrame     # source_product_id -> product_id


def load_products(raw_products: DataFrame, key_base: int = 0) -> ProductLoad:
    """Clean the product export; kept rows get ``key_base + 1, 2, …`` in file order.

    First row per product id wins (even when only a later copy has a price);
    category is title-cased and required; stock that is not a whole number is
    missing and becomes 0 (counted as filled); price must be a number and is
    rounded half-up to cents.
    """
    r = flag_first(with_file_position(raw_products), ["product_id"])
    clean_category = title_case("category")
    stock = parse_whole_number("stock_quantity")
    price = parse_money("price")
    r = (
        r.withColumn("clean_category", clean_category)
        .withColumn("clean_price", price)
        .withColumn("clean_stock", F.coalesce(stock, F.lit(0)))
        .withColumn(
            "outcome",
            F.when(~F.col("_is_first"), F.lit("duplicate"))
            .when(F.col("clean_category").isNull(), F.lit("missing_category"))
            .when(F.col("clean_price").isNull(), F.lit("missing_price")),
        )
        .withColumn(
            "filled",
            F.col("_is_first") & F.col("clean_category").isNotNull() & stock.isNull(),
        )
        .drop("_is_first")
    )
    r = materialize(r, "products_tagged")
    kept = number_rows(r.filter(F.col("outcome").isNull()), list(FILE_ORDER), "product_key", start=key_base + 1)
    rest = r.filter(F.col("outcome").isNotNull()).withColumn("product_key", F.lit(None).cast("bigint"))
    tagged = materialize(rest.unionByName(kept.select(*rest.columns)), "products_outcome")
    loaded = tagged.filter(F.col("outcome").isNull())
    table = loaded.select(
        F.col("product_key").alias("product_id"), "product_name", F.col("clean_category").alias("category"),
        F.col("clean_price").alias("price"), F.col("clean_stock").alias("stock_quantity"),
    )
    key_map = loaded.select(F.col("product_id").alias("source_product_id"), F.col("product_key").alias("product_id"))
    return ProductLoad(tagged=tagged, table=table, key_map=key_map)


def tag_sales(raw_sales: DataFrame, customer_map: DataFrame, product_map: DataFrame) -> DataFrame:
    """Tag every raw sales line with its outcome and cleaned values.

    Kept lines (outcome NULL) carry ``customer_key``, ``product_key``,
    ``sale_date``, ``qty``, ``price`` and ``subtotal``.  The lines are dealt out by
    transaction id (see :func:`in_slices`).
    """
    r = with_file_position(raw_sales)
    cmap = customer_map.select(
        F.col("source_customer_id").alias("customer_id"), F.col("customer_id").alias("customer_key")
    )
    pmap = product_map.select(F.col("source_product_id").alias("product_id"), F.col("product_id").alias("product_key"))
    # Lines missing an id cannot match; keeping them out of the joins stops all
    # NULL keys from landing in one shuffle partition.
    with_ids = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()

    def with_parents(lines: DataFrame) -> DataFrame:
        joined = lines.filter(with_ids).join(cmap, "customer_id", "left").join(pmap, "product_id", "left")
        partial = (
            lines.filter(~with_ids)
            .withColumn("customer_key", F.lit(None).cast("bigint"))
            .withColumn("product_key", F.lit(None).cast("bigint"))
        )
        return joined.unionByName(partial.select(*joined.columns))

    # Copies share their transaction id, so they meet where its lines do.  Lines without
    # one may be many and are compared beforehand.
    no_id = F.col("transaction_id").isNull()
    loose = with_parents(flag_first(r.filter(no_id), sales_copy_key()))
    dealt = in_slices(
        with_parents(r.filter(~no_id)).withColumn("_is_first", F.lit(None).cast("boolean")).unionByName(loose),
        "transaction_id", raw_sales,
    )
    copies = Window.partitionBy("_slice", *RAW_TEXT_COLUMNS["sales"][:3], "_q_key", "_p_key", "transaction_date", "status")
    r = (
        dealt.withColumns({"_q_key": numeric_text_key("quantity"), "_p_key": numeric_text_key("unit_price")})
        .withColumn("_copy", F.row_number().over(copies.orderBy(*FILE_ORDER)))
        .withColumn("_is_first", F.coalesce("_is_first", F.col("_copy") == 1))
        .drop("_q_key", "_p_key", "_copy")
    )
    qty = parse_whole_number("quantity")
    price = parse_money("unit_price")
    r = (
        r.withColumn("sale_date", parse_mixed_date("transaction_date"))
        .withColumn("qty", qty)
        .withColumn("price", price)
        .withColumn("subtotal", (F.col("qty") * F.col("price")).try_cast("decimal(12,2)"))
        .withColumn(
            "outcome",
            F.when(~F.col("_is_first"), F.lit("duplicate"))
            .when(F.col("customer_key").isNull() | F.col("product_key").isNull(), F.lit(SALES_REASONS[0]))
            .when(F.col("sale_date").isNull(), F.lit(SALES_REASONS[1]))
            .when(F.col("transaction_id").isNull(), F.lit(SALES_REASONS[2]))
            .when(F.col("qty").isNull(), F.lit(SALES_REASONS[3]))
            .when(F.col("price").isNull(), F.lit(SALES_REASONS[4]))
            .when(F.col("subtotal").isNull(), F.lit(SALES_REASONS[5])),
        )
        .withColumn("filled", F.lit(False))
        .drop("_is_first")
    )
    return r


@dataclass
class SalesLoad:
    tagged: DataFrame      # every raw line with outcome
    lines: DataFrame       # one row per loaded item, with order columns and source ids
    orders: DataFrame
    order_items: DataFrame


def load_sales(raw_sales: DataFrame, customer_map: DataFrame, product_map: DataFrame,
               order_base: int = 0, item_base: int = 0,
               order_status: str | None = LOADED_ORDER_STATUS) -> SalesLoad:
    """Turn raw sales lines into orders and order items.

    One order per transaction id, numbered in transaction id text order; its
    customer and date come from its first kept line in file order; its total is
    the sum of its line subtotals.  Items are numbered by (transaction id, file
    order).  Every order is stored with ``order_status`` (``Completed``, as the
    shop's loader does); with ``None`` the order keeps the status its first
    line reported, trimmed and title-cased.
    """
    if "received_at" not in raw_sales.columns:  # files on disk don't say when a line arrived
        raw_sales = raw_sales.withColumn("received_at", F.lit(None).cast("timestamp"))
    kept = F.col("outcome").isNull()
    order = Window.partitionBy("_slice", "transaction_id").orderBy(*FILE_ORDER)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = Window.partitionBy("_slice").orderBy("transaction_id", *FILE_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tagged = tag_sales(raw_sales, customer_map, product_map).withColumns({
        "_first": F.first(F.when(kept, F.struct("_rid", "customer_key", "sale_date", "status")), ignorenulls=True).over(whole),
        "_total": F.sum(F.when(kept, F.col("subtotal"))).over(whole).cast("decimal(14,2)"),
        "_lines": F.count_if(kept).over(whole).cast("int"),
    }).withColumn("_opens", kept & (F.col("_rid") == F.col("_first._rid"))).withColumns({
        "_item": F.count_if(kept).over(so_far), "_order": F.count_if("_opens").over(so_far),
    })
    tagged = materialize(tagged, "sales_tagged")
    # Orders and items before each slice: one row per slice.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name)
    offsets = tagged.groupBy("_slice").agg(F.max("_item").alias("_items_before"), F.max("_order").alias("_orders_before")).select(
        "_slice", earlier("_items_before"), earlier("_orders_before"))
    status = F.lit(order_status) if order_status is not None else F.initcap(F.trim("_first.status"))
    numbered = tagged.filter(kept).join(F.broadcast(offsets), "_slice").withColumns({
        "order_id": F.col("_order") + F.col("_orders_before") + order_base,
        "order_item_id": F.col("_item") + F.col("_items_before") + item_base,
        "order_status": status,
    })
    orders = numbered.filter("_opens").select(
        "order_id", "transaction_id", F.col("_first.customer_key").alias("customer_id"),
        F.col("_first.sale_date").alias("order_date"), F.col("_total").alias("total_amount"),
        F.col("order_status").alias("status"), F.col("_lines").alias("line_count"),
    )
    lines = numbered.select(
        "order_item_id", "order_id", "transaction_id",
        F.col("_first.customer_key").alias("customer_id"), F.col("product_key").alias("product_id"),
        F.col("_first.sale_date").alias("order_date"), F.col("qty").alias("quantity"), F.col("price").alias("unit_price"),
        "subtotal", F.col("_total").alias("order_total"), F.col("order_status").alias("status"),
        F.col("customer_id").alias("source_customer_id"), F.col("product_id").alias("source_product_id"),
        F.col("customer_key").alias("line_customer_id"), "sale_date", F.col("status").alias("source_status"),
        "source_file", "line_number", "received_at",
    )
    return SalesLoad(
        tagged=tagged,
        lines=lines,
        orders=orders,
        order_items=lines.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal"),
    )
