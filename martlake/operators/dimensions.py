"""Star-schema dimensions: calendar, customers (type 1) and products (type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.catalog import utc_date
from martlake.functions import date_key
from martlake.operators.keys import number_rows
from martlake.operators.reports import full_name

# Attributes whose change opens a new product version.
PRODUCT_TRACKED = ("product_name", "category", "subcategory", "unit_price", "stock_status")
CUSTOMER_TYPE1 = ("first_name", "last_name", "email", "city", "customer_segment")


def build_dim_date(dates: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Contiguous calendar from the earliest to the latest date of ``dates``.

    The bounds are one aggregate row; the calendar is generated from them
    (a few thousand rows for a decade) rather than read from the facts.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def build_dim_customer(customers: DataFrame, customer_key_map: DataFrame, city_states: DataFrame) -> DataFrame:
    """Customer dimension keyed by the loaded customer id.

    The natural id is the smallest source id mapped to the customer; state
    comes from the city map by exact city text.
    """
    natural = customer_key_map.groupBy("customer_id").agg(F.min("source_customer_id").alias("natural_id"))
    return (
        customers.join(natural, "customer_id", "left")
        .join(city_states, "city", "left")
        .select(
            F.col("customer_id").cast("bigint").alias("customer_key"),
            F.col("natural_id").alias("customer_id"),
            full_name().alias("customer_name"),
            "email", "city", "state",
            F.lit(None).cast("string").alias("customer_segment"),
            date_key("registration_date").alias("registration_date_key"),
        )
    )


def latest_customer_change(changes: DataFrame) -> DataFrame:
    """Latest change per customer id; ties at one instant go to the greatest values."""
    order = F.struct("changed_at", *CUSTOMER_TYPE1)
    return changes.groupBy("customer_id").agg(
        F.max_by(F.struct(*CUSTOMER_TYPE1), order).alias("c")
    ).select("customer_id", *[F.col(f"c.{c}").alias(c) for c in CUSTOMER_TYPE1])


def scd1_merge(dim_customer: DataFrame, changes: DataFrame, city_states: DataFrame) -> DataFrame:
    """Overwrite name, email, city, segment and state with each customer's latest change.

    A change to NULL is applied.  Keys never change and no history is kept;
    changes for unknown ids are ignored.  Applying the same changes twice gives
    the same dimension.
    """
    latest = latest_customer_change(changes).withColumn("_changed", F.lit(True))
    states = city_states.select(F.col("city").alias("_new_city"), F.col("state").alias("_new_state"))
    merged = dim_customer.join(latest.withColumnRenamed("city", "_new_city")
                               .withColumnRenamed("email", "_new_email")
                               .withColumnRenamed("customer_segment", "_new_segment"), "customer_id", "left")
    merged = merged.join(states, "_new_city", "left")
    ch = F.col("_changed").isNotNull()
    return merged.select(
        "customer_key", "customer_id",
        F.when(ch, full_name()).otherwise(F.col("customer_name")).alias("customer_name"),
        F.when(ch, F.col("_new_email")).otherwise(F.col("email")).alias("email"),
        F.when(ch, F.col("_new_city")).otherwise(F.col("city")).alias("city"),
        F.when(ch, F.col("_new_state")).otherwise(F.col("state")).alias("state"),
        F.when(ch, F.col("_new_segment")).otherwise(F.col("customer_segment")).alias("customer_segment"),
        "registration_date_key",
    )


def stock_status(stock: F.Column) -> F.Column:
    return F.when(stock > 0, F.lit("In Stock")).otherwise(F.lit("Out of Stock"))


def daily_states(product_changes: DataFrame) -> DataFrame:
    """State of each product at the end of each UTC ``day`` with changes; the last change wins."""
    tie = F.struct("changed_at", "unit_price", "stock_quantity", "category", "subcategory", "product_name")
    return (
        product_changes.withColumn("day", utc_date("changed_at"))
        .groupBy("product_id", "day")
        .agg(F.max_by(F.struct("product_name", "category", "subcategory", "unit_price", "stock_quantity"), tie).alias("s"))
        .select(
            "product_id", "day", "s.product_name", "s.category", "s.subcategory", "s.unit_price",
            stock_status(F.col("s.stock_quantity")).alias("stock_status"),
        )
    )


def versions_of(daily: DataFrame) -> DataFrame:
    """Versions from daily states.

    A day opens a version when a tracked attribute differs from the day before
    (NULL equals NULL); the version ends where the next one starts.
    """
    by_day = Window.partitionBy("product_id").orderBy("day")
    same = F.lit(True)
    for c in PRODUCT_TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_day))
    opened = daily.withColumn("_opens", F.coalesce(~same, F.lit(True)) | F.lag("day").over(by_day).isNull())
    versions = opened.filter("_opens").drop("_opens")
    return versions.select(
        "product_id", *PRODUCT_TRACKED,
        F.col("day").alias("effective_start_date"),
        F.lead("day").over(by_day).alias("effective_end_date"),
    ).withColumn("is_current", F.col("effective_end_date").isNull())


def scd2_versions(product_changes: DataFrame) -> DataFrame:
    """Product versions (without keys) from a dated feed of full product states."""
    return versions_of(daily_states(product_changes))


def scd2_merge_days(dim_product: DataFrame, product_changes: DataFrame) -> DataFrame:
    """``dim_product`` after the changes of whole days that follow those merged before.

    The current version of a changed product counts as one more daily state, so
    it is closed or goes on.  Stored keys stay; new versions are numbered after
    them by start date and product id.
    """
    states = daily_states(product_changes)
    current = dim_product.filter("is_current").join(states.select("product_id").distinct(), "product_id", "left_semi")
    before = current.select("product_id", F.col("effective_start_date").alias("day"), *PRODUCT_TRACKED)
    versions = versions_of(states.unionByName(before)).join(
        current.select("product_id", "effective_start_date", "product_key"), ["product_id", "effective_start_date"], "left")
    last = dim_product.agg(F.max("product_key")).first()[0] or 0
    new = number_rows(versions.filter(F.col("product_key").isNull()).drop("product_key"),
                      ["effective_start_date", "product_id"], "product_key", start=last + 1)
    untouched = dim_product.join(current.select("product_key"), "product_key", "left_anti").select(*dim_product.columns)
    return untouched.unionByName(versions.filter(F.col("product_key").isNotNull())).unionByName(new)


def scd2_merge(product_changes: DataFrame) -> DataFrame:
    """Product dimension with full history, keys numbered by (product id, start date)."""
    v = number_rows(scd2_versions(product_changes), ["product_id", "effective_start_date"], "product_key")
    return v.select(
        "product_key", "product_id", "product_name", "category", "subcategory", "unit_price", "stock_status",
        "effective_start_date", "effective_end_date", "is_current",
    )


def scd2_rebuild(dim_product: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Product dimension from the whole feed, with the keys that ``dim_product`` already gave.

    A version is known by product id and start date; new ones are numbered after the stored keys.
    """
    stored = dim_product.select(
        "product_key", F.col("product_id").alias("_product"), F.col("effective_start_date").alias("_start"))
    versions = scd2_versions(product_changes).join(
        stored, F.col("product_id").eqNullSafe(F.col("_product")) & (F.col("effective_start_date") == F.col("_start")), "left",
    ).drop("_product", "_start")
    last = dim_product.agg(F.max("product_key")).first()[0] or 0
    new = number_rows(versions.filter(F.col("product_key").isNull()).drop("product_key"),
                      ["product_id", "effective_start_date"], "product_key", start=last + 1)
    return versions.filter(F.col("product_key").isNotNull()).unionByName(new).select(*dim_product.columns)


def link_versions(items: DataFrame, dim_product: DataFrame, product_col: str = "source_product_id",
                  date_col: str = "order_date") -> DataFrame:
    """Attach the product version in force on each item's date (``version_key`` or NULL).

    A sale on a change day takes the new version.  Every version is listed under each
    month that it covers, so an item meets only the versions of its own month, a month's
    days at most, and the items of a popular product are dealt out by month.  Listed by
    month, the versions are many times the size of ``dim_product``, by which Spark would take
    them for small enough to broadcast; so both sides are sorted and merged.
    """
    last = items.agg(F.max(date_col)).first()[0]
    month = lambda day: F.trunc(day, "month")
    start, end = F.col("effective_start_date"), F.coalesce(F.date_sub("effective_end_date", 1), F.lit(last).cast("date"))
    covered = F.sequence(month(start), month(F.greatest(start, end)), F.expr("INTERVAL 1 MONTH"))
    v = dim_product.select(
        F.col("product_id").alias("_v_product"), F.explode(covered).alias("_v_month"), F.col("product_key").alias("version_key"),
        start.alias("_v_start"), F.col("effective_end_date").alias("_v_end"),
    )
    cond = (
        (F.col(product_col) == F.col("_v_product")) & (month(F.col(date_col)) == F.col("_v_month"))
        & (F.col("_v_start") <= F.col(date_col))
        & (F.col("_v_end").isNull() | (F.col(date_col) < F.col("_v_end")))
    )
    return items.join(v.hint("merge"), cond, "left").drop("_v_product", "_v_month", "_v_start", "_v_end")
