"""Constraint checks of the normalized schema, run as a job that returns violations.

Parquet tables do not enforce keys, NOT NULL or lengths, so the load checks
them itself.  Row rules are evaluated in one aggregation pass per table;
uniqueness is a grouped count; foreign keys are anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Normalized schema rules: primary keys, required columns, text lengths,
# decimal(10,2) columns and foreign keys (child column -> parent table.column).
PRIMARY_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id"}
REQUIRED = {
    "customers": ["first_name", "last_name", "email"],
    "products": ["product_name", "category", "price"],
    "orders": ["customer_id", "order_date", "total_amount"],
    "order_items": ["order_id", "product_id", "quantity", "unit_price", "subtotal"],
}
MAX_LENGTH = {
    "customers": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20, "city": 50},
    "products": {"product_name": 100, "category": 50},
    "orders": {"status": 20},
}
DECIMAL_10_2 = {
    "products": ["price"],
    "orders": ["total_amount"],
    "order_items": ["unit_price", "subtotal"],
}
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]
_DECIMAL_LIMIT = 10 ** 8  # decimal(10,2) holds |x| < 10^8


def _row_rules(name: str, df: DataFrame) -> DataFrame:
    checks = []
    pk = PRIMARY_KEYS[name]
    checks.append(("not_null", pk, F.col(pk).isNull()))
    for c in REQUIRED.get(name, []):
        checks.append(("not_null", c, F.col(c).isNull()))
    for c, n in MAX_LENGTH.get(name, {}).items():
        checks.append(("max_length", c, F.length(c) > n))
    for c in DECIMAL_10_2.get(name, []):
        v = F.col(c).cast("decimal(38,6)")
        checks.append(("decimal_range", c, (F.abs(v) >= _DECIMAL_LIMIT) | (v != F.round(v, 2))))
    aggs = [F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{rule}', '{col}', c{i}" for i, (rule, col, _) in enumerate(checks))
    return counts.selectExpr(
        f"stack({len(checks)}, {stack}) AS (rule, column_name, violations)"
    ).withColumn("table_name", F.lit(name))


def _unique(name: str, df: DataFrame, col: str, key, rule: str) -> DataFrame:
    dup = df.filter(F.col(col).isNotNull()).groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return dup.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), "violations"
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violated (table, rule, column) with the count of offending rows."""
    parts = []
    for name, df in tables.items():
        parts.append(_row_rules(name, df).select("table_name", "rule", "column_name", "violations"))
        pk = PRIMARY_KEYS[name]
        parts.append(_unique(name, df, pk, F.col(pk), "unique"))
    parts.append(_unique("customers", tables["customers"], "email", F.lower("email"), "unique_ignore_case"))
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        missing = (
            tables[child].filter(F.col(ccol).isNotNull())
            .join(tables[parent].select(F.col(pcol).alias(ccol)), ccol, "left_anti")
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        parts.append(missing.select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(ccol).alias("column_name"),
            "violations",
        ))
    return reduce(DataFrame.unionByName, parts).filter(F.col("violations") > 0)
