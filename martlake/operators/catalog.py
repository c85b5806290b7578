"""Jobs over the nested product catalog (one document per product).

Reviews are embedded arrays, so per-document work uses array functions
(``filter``, ``aggregate``, ``slice``) row by row without a shuffle; only
catalog-wide summaries group or explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.schemas import REVIEW

def _empty_reviews() -> Column:
    return F.array().cast(T.ArrayType(REVIEW))


def review_count(reviews: str = "reviews") -> Column:
    """Number of review elements; 0 when the array is missing."""
    return F.coalesce(F.array_size(reviews), F.lit(0)).cast("int")


def rated(reviews: str = "reviews") -> Column:
    """Non-null ratings of the review array (empty when missing)."""
    return F.filter(F.coalesce(F.col(reviews).getField("rating"), F.array().cast("array<int>")), lambda r: r.isNotNull())


def rating_sum(reviews: str = "reviews") -> Column:
    return F.aggregate(rated(reviews), F.lit(0).cast("bigint"), lambda acc, r: acc + r)


def mean_rating(reviews: str = "reviews") -> Column:
    """Mean of the non-null ratings of a document; NULL when there are none."""
    return F.try_divide(rating_sum(reviews).cast("double"), F.size(rated(reviews)))


def catalog_import(docs: DataFrame) -> DataFrame:
    """Summary and shape check of each document; the documents themselves are kept whole."""
    bad_rating = F.exists(F.coalesce(F.col("reviews"), _empty_reviews()),
                          lambda r: r["rating"].isNotNull() & ((r["rating"] < 1) | (r["rating"] > 5)))
    valid = ~(F.col("product_id").isNull() | F.col("name").isNull() | F.coalesce(F.col("price") < 0, F.lit(False)) | bad_rating)
    return docs.select(
        "product_id", "name", "category", "price",
        review_count().alias("review_count"),
        F.size(rated()).cast("int").alias("rated_reviews"),
        F.coalesce(F.array_size(F.map_keys("specifications")), F.lit(0)).cast("int").alias("spec_count"),
        valid.alias("valid"),
    )


def catalog_filter(docs: DataFrame, category: str = "Electronics", max_price: float = 50000) -> DataFrame:
    """Documents of ``category`` (exact text) priced strictly below ``max_price``."""
    return docs.filter((F.col("category") == category) & (F.col("price") < F.lit(max_price))).select(
        "product_id", "name", "price", "stock"
    )


def catalog_avg_rating(docs: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Documents whose mean rating is at least ``min_rating``, mean rounded half-even to 2 places."""
    m = mean_rating()
    return docs.select("product_id", "name", "category", m.alias("_m")).filter(F.col("_m") >= min_rating).select(
        "product_id", "name", "category", F.bround("_m", 2).alias("avg_rating")
    )


def append_reviews(docs: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Documents with their new reviews appended (posted_at, then review_id order).

    Exact repeats of a new review count once; reviews for unknown products
    are ignored; a missing array becomes the new reviews alone.  The new
    elements of one product are gathered with one ``collect_list``: they all
    end up in that product's document anyway.
    """
    fresh = (
        new_reviews.dropDuplicates()
        .join(docs.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            "posted_at", "review_id",
            F.struct("user_id", "username", "rating", "comment", F.col("posted_at").alias("date")).alias("r"),
        ))).alias("_new"))
        .select("product_id", F.transform("_new", lambda x: x["r"]).alias("_new"))
    )
    merged = docs.join(fresh, "product_id", "left")
    reviews = F.when(F.col("_new").isNull(), F.col("reviews")).otherwise(
        F.concat(F.coalesce(F.col("reviews"), _empty_reviews()), F.col("_new"))
    )
    return merged.withColumn("reviews", reviews).drop("_new").select(*docs.columns)


def last_reviews(docs: DataFrame, n: int = 1) -> DataFrame:
    """The last ``n`` review elements of each document by array position."""
    r = F.coalesce(F.col("reviews"), _empty_reviews())
    start = F.greatest(F.size(r) - F.lit(n) + 1, F.lit(1))
    return docs.select("product_id", "name", F.slice(r, start, F.lit(n)).alias("last_reviews"))


def category_prices(docs: DataFrame) -> DataFrame:
    """Mean price (half-even, 2 places) and documents per category, by unrounded mean descending."""
    # ``avg`` keeps six places only, which can round a mean onto a tie.
    mean = F.try_divide(F.sum("price").cast("decimal(27,2)"), F.count("price").cast("decimal(10,0)"))
    g = docs.groupBy("category").agg(mean.alias("_avg"), F.count(F.lit(1)).alias("product_count"))
    return g.orderBy(F.col("_avg").desc_nulls_last(), "category").select(
        "category", F.bround("_avg", 2).cast("double").alias("avg_price"), "product_count"
    )


def brand_summary(docs: DataFrame) -> DataFrame:
    """Products, mean price, reviews and mean rating per specification brand."""
    per_doc = docs.select(
        F.col("specifications").getItem("brand").alias("brand"), "price",
        review_count().alias("n_reviews"), rating_sum().alias("r_sum"), F.size(rated()).alias("r_n"),
    )
    return per_doc.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("avg_price"),
        F.sum("n_reviews").cast("bigint").alias("reviews"),
        F.try_divide(F.sum("r_sum").cast("double"), F.sum("r_n")).alias("avg_rating"),
    )


def spec_keys(docs: DataFrame) -> DataFrame:
    """Specification keys in use: documents, distinct values and categories per key."""
    entries = docs.select("product_id", "category", F.explode("specifications").alias("spec_key", "value"))
    return entries.groupBy("spec_key").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_distinct("category").alias("categories"),
    )


def rating_vs_sales(docs: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Each document's rating beside the units and revenue its product sold."""
    sold = sales_lines.groupBy(F.col("source_product_id").alias("product_id")).agg(
        F.sum("quantity").alias("_u"), F.sum("subtotal").alias("_r")
    )
    return docs.select("product_id", "category", mean_rating().alias("avg_rating"), review_count().alias("review_count")).join(
        sold, "product_id", "left"
    ).select(
        "product_id", "category", "avg_rating", "review_count",
        F.coalesce("_u", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("_r", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def review_activity(docs: DataFrame) -> DataFrame:
    """Reviews, rated reviews, mean rating and reviewed products per calendar month."""
    r = docs.select("product_id", F.explode("reviews").alias("r")).filter(F.col("r.date").isNotNull())
    return r.groupBy(F.trunc(utc_date(F.col("r.date")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("r.rating").alias("rated"),
        F.try_divide(F.sum("r.rating").cast("double"), F.count("r.rating")).alias("avg_rating"),
        F.count_distinct("product_id").alias("products"),
    )


def review_word_ratings(docs: DataFrame) -> DataFrame:
    """Mean rating of the reviews that use a word, per category, beside that of all its reviews.

    Only reviews with a rating and a comment count.  A word is a run of letters and
    combining marks in lower case; a review that repeats it counts once.
    """
    words = F.transform(F.regexp_extract_all("r.comment", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)), F.lower)
    reviews = docs.select("category", F.explode("reviews").alias("r")).where("r.rating IS NOT NULL AND r.comment IS NOT NULL")
    mean = F.sum("rating").cast("double") / F.count("*")
    of_category = reviews.select("category", "r.rating").groupBy(F.col("category").alias("of")).agg(mean.alias("category_avg_rating"))
    of_word = reviews.select("category", "r.rating", F.explode(F.array_distinct(words)).alias("word")).groupBy("category", "word").agg(
        F.count("*").alias("reviews"), mean.alias("avg_rating"))
    return of_word.join(of_category, F.col("category").eqNullSafe(F.col("of"))).select(
        "category", "word", "reviews", "avg_rating", "category_avg_rating")


def brand_sales(docs: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Yearly units, revenue and orders per catalog brand (NULL brand when unknown)."""
    brands = docs.select(F.col("product_id").alias("source_product_id"), F.col("specifications").getItem("brand").alias("brand"))
    per = sales_lines.groupBy("source_product_id", F.year("order_date").alias("year"), "order_id").agg(
        F.sum("quantity").alias("_u"), F.sum("subtotal").alias("_r")
    )
    return per.join(brands, "source_product_id", "left").groupBy("brand", "year").agg(
        F.sum("_u").cast("bigint").alias("units"),
        F.sum("_r").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    ).select("brand", F.col("year").cast("int"), "units", "revenue", "orders")


# SQL restatements of the catalog jobs (DuckDB dialect), for checking them.
_RATED = "list_filter(list_transform(coalesce(reviews, []), lambda r: r.rating), lambda x: x IS NOT NULL)"
_MEAN = f"CASE WHEN len({_RATED}) > 0 THEN CAST(list_sum({_RATED}) AS DOUBLE) / len({_RATED}) END"
_BRAND = "map_extract(specifications, 'brand')[1]"
_APPENDED = """
WITH fresh AS (
  SELECT product_id, list(struct_pack(user_id := user_id, username := username, rating := rating, comment := comment,
                                      date := posted_at) ORDER BY posted_at, review_id) AS new_reviews
  FROM (SELECT DISTINCT * FROM new_reviews) n
  WHERE product_id IN (SELECT product_id FROM product_docs) GROUP BY product_id),
appended AS (
  SELECT d.* REPLACE (CASE WHEN f.new_reviews IS NULL THEN d.reviews
                           ELSE list_concat(coalesce(d.reviews, []), f.new_reviews) END AS reviews)
  FROM product_docs d LEFT JOIN fresh f USING (product_id))
"""

CATALOG_IMPORT_SQL = f"""
SELECT product_id, name, category, price, CAST(coalesce(len(reviews), 0) AS INTEGER) AS review_count,
       CAST(len({_RATED}) AS INTEGER) AS rated_reviews, CAST(coalesce(cardinality(specifications), 0) AS INTEGER) AS spec_count,
       NOT (product_id IS NULL OR name IS NULL OR coalesce(price < 0, false)
            OR coalesce(list_bool_or(list_transform(coalesce(reviews, []),
                 lambda r: r.rating IS NOT NULL AND (r.rating < 1 OR r.rating > 5))), false)) AS valid
FROM product_docs"""

CATALOG_FILTER_SQL = """
SELECT product_id, name, price, stock FROM product_docs WHERE category = 'Electronics' AND price < 50000"""

CATALOG_AVG_RATING_SQL = f"""
SELECT product_id, name, category, round_even(m, 2) AS avg_rating
FROM (SELECT *, {_MEAN} AS m FROM product_docs) WHERE m >= 4.0"""

CATALOG_APPEND_REVIEW_SQL = _APPENDED + "SELECT product_id, reviews FROM appended"

CATALOG_LAST_REVIEW_SQL = _APPENDED + """
SELECT product_id, name,
  CASE WHEN reviews IS NULL THEN [] ELSE list_slice(reviews, greatest(len(reviews), 1), len(reviews)) END
    AS last_reviews
FROM appended"""

CATALOG_CATEGORY_PRICES_SQL = """
SELECT category,
  CASE WHEN n > 0 THEN CAST((q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 <> 0) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END
    AS avg_price,
  product_count
FROM (SELECT category, count(*) AS product_count, count(price) AS n,
             CAST(sum(price * 100) AS HUGEINT) // nullif(count(price), 0) AS q,
             CAST(sum(price * 100) AS HUGEINT) % nullif(count(price), 0) AS r
      FROM product_docs GROUP BY category)"""

CATALOG_BRAND_SUMMARY_SQL = f"""
SELECT {_BRAND} AS brand, count(*) AS products, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price,
       sum(coalesce(len(reviews), 0)) AS reviews,
       CASE WHEN sum(len({_RATED})) > 0 THEN CAST(sum(list_sum({_RATED})) AS DOUBLE) / sum(len({_RATED})) END AS avg_rating
FROM product_docs GROUP BY 1"""

CATALOG_SPEC_KEYS_SQL = """
SELECT e.key AS spec_key, count(*) AS documents, count(DISTINCT e.value) AS distinct_values,
       count(DISTINCT category) AS categories
FROM (SELECT category, unnest(map_entries(specifications)) AS e FROM product_docs) GROUP BY 1"""

CATALOG_REVIEW_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', r.date) AS DATE)) AS DATE) AS month, count(*) AS reviews,
       count(r.rating) AS rated, CAST(sum(r.rating) AS DOUBLE) / nullif(count(r.rating), 0) AS avg_rating,
       count(DISTINCT product_id) AS products
FROM (SELECT product_id, unnest(reviews) AS r FROM product_docs) WHERE r.date IS NOT NULL GROUP BY 1"""

CATALOG_REVIEW_WORD_RATINGS_SQL = r"""
WITH read AS (
  SELECT row_number() OVER () AS id, category, r.rating AS rating, r.comment AS comment
  FROM (SELECT category, unnest(reviews) AS r FROM product_docs) WHERE r.rating IS NOT NULL AND r.comment IS NOT NULL),
used AS (SELECT DISTINCT id, category, rating, lower(word) AS word
         FROM (SELECT *, unnest(regexp_extract_all(comment, '\p{L}[\p{L}\p{M}]*')) AS word FROM read))
SELECT category, word, count(*) AS reviews, avg(rating) AS avg_rating, any_value(mean) AS category_avg_rating
FROM used JOIN (SELECT category, avg(rating) AS mean FROM read GROUP BY 1) USING (category) GROUP BY 1, 2"""


def _with_load(sql: str) -> str:
    from martlake.operators.loads_sql import CLEANING_LOAD_CTES

    return CLEANING_LOAD_CTES + sql


CATALOG_RATING_VS_SALES_SQL = _with_load(f"""
SELECT d.product_id, d.category, {_MEAN.replace('reviews', 'd.reviews')} AS avg_rating,
       CAST(coalesce(len(d.reviews), 0) AS INTEGER) AS review_count,
       coalesce(s.units, 0) AS units, CAST(coalesce(s.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM product_docs d LEFT JOIN (SELECT source_product_id, sum(quantity) AS units, sum(subtotal) AS revenue
                               FROM items GROUP BY 1) s ON s.source_product_id = d.product_id""")

BRAND_SALES_SQL = _with_load(f"""
SELECT b.brand, CAST(year(i.order_date) AS INTEGER) AS year, sum(i.quantity) AS units,
       CAST(sum(i.subtotal) AS DECIMAL(22,2)) AS revenue, count(DISTINCT i.order_id) AS orders
FROM items i LEFT JOIN (SELECT product_id, {_BRAND} AS brand FROM product_docs) b ON b.product_id = i.source_product_id
GROUP BY 1, 2""")
