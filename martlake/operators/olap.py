"""Reports over the star schema: drill-downs, top-k, bands, roll-ups and slices.

Facts are filtered on ``date_key`` ranges (and on the ``sale_month``
partition column when present) so a one-year report reads only that year.
Facts are aggregated before they meet the product or customer dimension
wherever the grouping allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def facts_of_year(fact: DataFrame, year: int) -> DataFrame:
    cond = (F.col("date_key") >= year * 10000 + 101) & (F.col("date_key") <= year * 10000 + 1231)
    if "sale_month" in fact.columns:
        cond = cond & (F.col("sale_month") >= year * 100 + 1) & (F.col("sale_month") <= year * 100 + 12)
    return fact.filter(cond)


def monthly_drilldown(fact: DataFrame, dim_date: DataFrame, year: int = 2024) -> DataFrame:
    """Sales and units per month of ``year`` with year and quarter labels; no subtotals."""
    per_day = facts_of_year(fact, year).groupBy("date_key").agg(
        F.sum("total_amount").alias("s"), F.sum("quantity_sold").alias("q")
    )
    return (
        per_day.join(dim_date.select("date_key", "year", "quarter", F.col("month").alias("month_num"), "month_name"),
                     "date_key")
        .groupBy("year", "quarter", "month_num", "month_name")
        .agg(F.sum("s").cast("decimal(22,2)").alias("total_sales"), F.sum("q").cast("bigint").alias("total_quantity"))
        .select("year", "quarter", "month_num", "month_name", "total_sales", "total_quantity")
        .orderBy("year", "quarter", "month_num")
    )


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product versions with the most revenue and their share of all revenue.

    The overall total is one aggregate value; the top-k is taken on the
    per-version totals before the dimension join.
    """
    per_key = fact.groupBy("product_key").agg(
        F.sum("quantity_sold").cast("bigint").alias("units_sold"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
    )
    total = fact.agg(F.sum("total_amount")).first()[0]
    top = per_key.orderBy(F.col("revenue").desc(), "product_key").limit(k)
    if total is None or total == 0:
        pct = F.lit(None).cast("decimal(5,2)")
    else:
        pct = F.round(F.col("revenue").cast("decimal(24,2)") * 100 / F.lit(total).cast("decimal(22,2)"), 2).cast("decimal(5,2)")
    return (
        top.join(dim_product.select("product_key", "product_name", "category"), "product_key", "left")
        .select("product_key", "product_name", "category", "units_sold", "revenue", pct.alias("revenue_percentage"))
        .orderBy(F.col("revenue").desc(), "product_key")
    )


SEGMENT_ORDER = ("High Value", "Medium Value", "Low Value")


def customer_value_segments(fact: DataFrame, high: float = 50000, medium: float = 20000) -> DataFrame:
    """Customers banded High (> high), Medium (medium..high inclusive) or Low by spend."""
    spend = fact.groupBy("customer_key").agg(F.sum("total_amount").alias("spend"))
    band = (
        F.when(F.col("spend") > F.lit(high), SEGMENT_ORDER[0])
        .when(F.col("spend") >= F.lit(medium), SEGMENT_ORDER[1])
        .otherwise(SEGMENT_ORDER[2])
    )
    g = spend.groupBy(band.alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("spend").cast("decimal(22,2)").alias("total_revenue")
    )
    order = F.when(F.col("customer_segment") == SEGMENT_ORDER[0], 0).when(
        F.col("customer_segment") == SEGMENT_ORDER[1], 1).otherwise(2)
    return g.select(
        "customer_segment", "customer_count", "total_revenue",
        F.round(F.col("total_revenue") / F.col("customer_count"), 2).cast("decimal(22,2)").alias("avg_revenue_per_customer"),
    ).orderBy(order)


def quarter_category_revenue(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, year: int = 2024,
                             quarter: str = "Q1", current_only: bool = True) -> DataFrame:
    """Net revenue and units per category for one quarter, optionally current versions only."""
    q = QUARTERS.index(quarter) + 1
    lo, hi = year * 100 + 3 * q - 2, year * 100 + 3 * q
    f = fact.filter(((F.col("date_key") / 100).cast("int") >= lo) & ((F.col("date_key") / 100).cast("int") <= hi))
    if "sale_month" in fact.columns:
        f = f.filter((F.col("sale_month") >= lo) & (F.col("sale_month") <= hi))
    days = dim_date.filter((F.col("year") == year) & (F.col("quarter") == quarter)).select("date_key")
    per_key = f.join(days, "date_key", "left_semi").groupBy("product_key").agg(
        F.sum("total_amount").alias("r"), F.sum("quantity_sold").alias("u")
    )
    products = dim_product.filter("is_current") if current_only else dim_product
    return (
        per_key.join(products.select("product_key", "category"), "product_key")
        .groupBy("category")
        .agg(F.sum("r").cast("decimal(22,2)").alias("total_revenue"), F.sum("u").cast("bigint").alias("total_units_sold"))
        .orderBy(F.col("total_revenue").desc(), "category")
    )


def rollup_date_hierarchy(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Totals per month, quarter, year and overall (``level`` tells which)."""
    per_day = fact.groupBy("date_key").agg(
        F.sum("total_amount").alias("s"), F.sum("quantity_sold").alias("q"), F.count(F.lit(1)).alias("n")
    )
    j = per_day.join(dim_date.select("date_key", "year", "quarter", F.col("month").alias("month_num")), "date_key")
    r = j.rollup("year", "quarter", "month_num").agg(
        F.sum("s").cast("decimal(22,2)").alias("total_sales"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        F.sum("n").cast("bigint").alias("fact_count"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter").when(F.col("_g") == 3, "year").otherwise("all")
    return r.select(level.alias("level"), "year", "quarter", "month_num", "total_sales", "total_quantity", "fact_count")


def rollup_geography(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Totals per (state, city), per state and overall; real NULLs stay apart from subtotals."""
    per_customer = fact.groupBy("customer_key").agg(F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n"))
    j = per_customer.join(dim_customer.select("customer_key", "state", "city"), "customer_key", "left")
    r = j.rollup("state", "city").agg(
        F.sum("s").cast("decimal(22,2)").alias("total_sales"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("n").cast("bigint").alias("fact_count"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").otherwise("all")
    return r.select(level.alias("level"), "state", "city", "total_sales", "customers", "fact_count")


def star_slice_weekday_category(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                                year: int = 2024) -> DataFrame:
    """Sales of one year by day of week and product category, flagged weekend."""
    f = facts_of_year(fact, year)
    j = (
        f.join(dim_date.select("date_key", "day_of_week", "is_weekend"), "date_key")
        .join(dim_product.select("product_key", "category"), "product_key")
    )
    return j.groupBy("day_of_week", "category", "is_weekend").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("total_sales"),
        F.sum("quantity_sold").cast("bigint").alias("total_quantity"),
        F.count_distinct("order_id").alias("orders"),
    ).select("day_of_week", "category", "is_weekend", "total_sales", "total_quantity", "orders")


def star_slice(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]], group_by: list[str],
               where: F.Column | None = None) -> DataFrame:
    """Filter facts on and group them by attributes of the named dimensions.

    ``dims`` maps a name to ``(dimension, key column)``; only the dimensions
    given are joined.  Returns total sales, units, facts and distinct orders.
    """
    j = fact
    for dim, key in dims.values():
        j = j.join(dim, key)
    if where is not None:
        j = j.filter(where)
    return j.groupBy(*group_by).agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("total_sales"),
        F.sum("quantity_sold").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("fact_count"),
        F.count_distinct("order_id").alias("orders"),
    )


def rollup_product_hierarchy(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Totals per product version, per (category, subcategory), per category and overall.

    Facts are summed per product key first, so the roll-up works on one row per
    product version.
    """
    per_key = fact.groupBy("product_key").agg(
        F.sum("total_amount").alias("s"), F.sum("quantity_sold").alias("q"), F.count(F.lit(1)).alias("n")
    )
    j = per_key.join(dim_product.select("product_key", "category", "subcategory"), "product_key")
    r = j.rollup("category", "subcategory", "product_key").agg(
        F.sum("s").cast("decimal(22,2)").alias("total_sales"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        F.sum("n").cast("bigint").alias("fact_count"),
        F.grouping_id().alias("_g"),
    )
    level = (F.when(F.col("_g") == 0, "product").when(F.col("_g") == 1, "subcategory")
             .when(F.col("_g") == 3, "category").otherwise("all"))
    return r.select(level.alias("level"), "category", "subcategory", "product_key", "total_sales", "total_quantity",
                    "fact_count")
