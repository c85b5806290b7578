"""Explicit schemas of the shop's input and output tables (never inferred)."""

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw exports: every business column is text; source_file/line_number give file order.
RAW_CUSTOMERS = _struct(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("city", S), ("registration_date", S), ("source_file", S), ("line_number", I),
)
RAW_PRODUCTS = _struct(
    ("product_id", S), ("product_name", S), ("category", S), ("price", S), ("stock_quantity", S),
    ("source_file", S), ("line_number", I),
)
RAW_SALES = _struct(
    ("transaction_id", S), ("customer_id", S), ("product_id", S), ("quantity", S), ("unit_price", S),
    ("transaction_date", S), ("status", S), ("received_at", T.TimestampType()),
    ("source_file", S), ("line_number", I),
)
RAW_TEXT_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "phone", "city", "registration_date"],
    "products": ["product_id", "product_name", "category", "price", "stock_quantity"],
    "sales": ["transaction_id", "customer_id", "product_id", "quantity", "unit_price", "transaction_date", "status"],
}

STORED_CUSTOMERS = _struct(
    ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("city", S), ("registration_date", T.DateType()),
)
CITY_STATES = _struct(("city", S), ("state", S))

REVIEW = T.StructType([
    T.StructField("user_id", S), T.StructField("username", S), T.StructField("rating", I),
    T.StructField("comment", S), T.StructField("date", T.TimestampType()),
])
PRODUCT_DOCS = _struct(
    ("product_id", S), ("name", S), ("category", S), ("subcategory", S), ("price", MONEY), ("stock", I),
    ("specifications", T.MapType(S, S)), ("reviews", T.ArrayType(REVIEW)), ("tags", T.ArrayType(S)),
    ("warranty_months", I), ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()),
)
NEW_REVIEWS = _struct(
    ("review_id", L), ("product_id", S), ("user_id", S), ("username", S), ("rating", I),
    ("comment", S), ("posted_at", T.TimestampType()),
)
PRODUCT_CHANGES = _struct(
    ("product_id", S), ("changed_at", T.TimestampType()), ("product_name", S), ("category", S),
    ("subcategory", S), ("unit_price", MONEY), ("stock_quantity", I),
)
CUSTOMER_CHANGES = _struct(
    ("customer_id", S), ("changed_at", T.TimestampType()), ("first_name", S), ("last_name", S),
    ("email", S), ("phone", S), ("city", S), ("customer_segment", S),
)

INPUT_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_sales": RAW_SALES,
    "stored_customers": STORED_CUSTOMERS,
    "city_states": CITY_STATES,
    "product_docs": PRODUCT_DOCS,
    "new_reviews": NEW_REVIEWS,
    "product_changes": PRODUCT_CHANGES,
    "customer_changes": CUSTOMER_CHANGES,
}

PRODUCT_DIMENSION = _struct(
    ("product_key", L), ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S), ("unit_price", MONEY),
    ("stock_status", S), ("effective_start_date", T.DateType()), ("effective_end_date", T.DateType()),
    ("is_current", T.BooleanType()),
)

# Normalized tables written by the cleaning load.
CUSTOMERS = STORED_CUSTOMERS
PRODUCTS = _struct(("product_id", L), ("product_name", S), ("category", S), ("price", MONEY), ("stock_quantity", I))
ORDERS = _struct(
    ("order_id", L), ("transaction_id", S), ("customer_id", L), ("order_date", T.DateType()),
    ("total_amount", T.DecimalType(14, 2)), ("status", S), ("line_count", I),
)
ORDER_ITEMS = _struct(
    ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("unit_price", MONEY),
    ("subtotal", T.DecimalType(12, 2)),
)
