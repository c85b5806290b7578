"""The star schema restated as SQL text over the raw inputs, for checking the Spark jobs.

``WAREHOUSE_CTES`` extends the cleaning load's SQL with ``dim_date``,
``dim_customer0`` (before changes), ``dim_customer``, ``dim_product`` and
``fact``; the report texts below append their final SELECT.
"""

from martlake.operators.loads_sql import CLEANING_LOAD_CTES

_UTC_DAY = "CAST(timezone('UTC', {}) AS DATE)"

WAREHOUSE_CTES = CLEANING_LOAD_CTES + f""",
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         strftime(d, '%A') AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%B') AS month_name, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter, CAST(year(d) AS INTEGER) AS year,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d FROM orders)),
natural_ids AS (SELECT ckey AS customer_id, min(src_id) AS natural_id FROM cmap GROUP BY 1),
dim_customer0 AS (
  SELECT c.customer_id AS customer_key, n.natural_id AS customer_id, c.first_name || ' ' || c.last_name AS customer_name,
         c.email, c.city, cs.state, CAST(NULL AS VARCHAR) AS customer_segment,
         CAST(strftime(c.registration_date, '%Y%m%d') AS INTEGER) AS registration_date_key
  FROM customers c LEFT JOIN natural_ids n ON n.customer_id = c.customer_id LEFT JOIN city_states cs ON cs.city = c.city),
latest_change AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, first_name DESC NULLS LAST,
      last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, customer_segment DESC NULLS LAST) AS r
    FROM customer_changes) WHERE r = 1),
dim_customer AS (
  SELECT d.customer_key, d.customer_id,
    CASE WHEN l.customer_id IS NOT NULL THEN l.first_name || ' ' || l.last_name ELSE d.customer_name END AS customer_name,
    CASE WHEN l.customer_id IS NOT NULL THEN l.email ELSE d.email END AS email,
    CASE WHEN l.customer_id IS NOT NULL THEN l.city ELSE d.city END AS city,
    CASE WHEN l.customer_id IS NOT NULL THEN cs.state ELSE d.state END AS state,
    CASE WHEN l.customer_id IS NOT NULL THEN l.customer_segment ELSE d.customer_segment END AS customer_segment,
    d.registration_date_key
  FROM dim_customer0 d LEFT JOIN latest_change l ON l.customer_id = d.customer_id
  LEFT JOIN city_states cs ON cs.city = l.city),
pdaily AS (
  SELECT * FROM (
    SELECT product_id, {_UTC_DAY.format('changed_at')} AS day, product_name, category, subcategory, unit_price,
      CASE WHEN stock_quantity > 0 THEN 'In Stock' ELSE 'Out of Stock' END AS stock_status,
      row_number() OVER (PARTITION BY product_id, {_UTC_DAY.format('changed_at')} ORDER BY changed_at DESC,
        unit_price DESC NULLS LAST, stock_quantity DESC NULLS LAST, category DESC NULLS LAST,
        subcategory DESC NULLS LAST, product_name DESC NULLS LAST) AS r
    FROM product_changes) WHERE r = 1),
pday_lag AS (
  SELECT *, lag(day) OVER w AS l_day, lag(product_name) OVER w AS l_name, lag(category) OVER w AS l_cat,
         lag(subcategory) OVER w AS l_sub, lag(unit_price) OVER w AS l_price, lag(stock_status) OVER w AS l_status
  FROM pdaily WINDOW w AS (PARTITION BY product_id ORDER BY day)),
pver AS (
  SELECT product_id, product_name, category, subcategory, unit_price, stock_status, day AS effective_start_date
  FROM pday_lag
  WHERE l_day IS NULL OR product_name IS DISTINCT FROM l_name OR category IS DISTINCT FROM l_cat
     OR subcategory IS DISTINCT FROM l_sub OR unit_price IS DISTINCT FROM l_price OR stock_status IS DISTINCT FROM l_status),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id, effective_start_date) AS product_key, product_id, product_name, category,
         subcategory, unit_price, stock_status, effective_start_date,
         lead(effective_start_date) OVER (PARTITION BY product_id ORDER BY effective_start_date) AS effective_end_date,
         lead(effective_start_date) OVER (PARTITION BY product_id ORDER BY effective_start_date) IS NULL AS is_current
  FROM pver),
fact AS (
  SELECT row_number() OVER (ORDER BY i.order_item_id) AS sale_key, i.transaction_id AS order_id,
         CAST(strftime(i.order_date, '%Y%m%d') AS INTEGER) AS date_key, p.product_key, i.customer_id AS customer_key,
         i.quantity AS quantity_sold, i.unit_price, CAST(i.quantity * i.unit_price AS DECIMAL(12,2)) AS gross_amount,
         CAST(0 AS DECIMAL(10,2)) AS discount_amount, CAST(i.quantity * i.unit_price AS DECIMAL(12,2)) AS total_amount
  FROM items i JOIN dim_product p ON p.product_id = i.source_product_id AND p.is_current),
linked AS (
  SELECT i.*, v.product_key AS version_key FROM items i LEFT JOIN dim_product v
    ON v.product_id = i.source_product_id AND v.effective_start_date <= i.order_date
   AND (v.effective_end_date IS NULL OR i.order_date < v.effective_end_date))
"""

BUILD_DIM_DATE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_date"
BUILD_DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer0"
SCD1_MERGE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
SCD2_MERGE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
BUILD_FACT_SALES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact"
SCD2_POINT_IN_TIME_SQL = WAREHOUSE_CTES + """
SELECT order_item_id, source_product_id AS product_id, order_date, version_key AS product_key FROM linked"""
FACT_LOAD_REJECTS_SQL = WAREHOUSE_CTES + """
SELECT i.order_item_id, i.source_product_id AS product_id, 'missing_product_version' AS reason
FROM items i WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = i.source_product_id AND p.is_current)"""
PRODUCT_VERSION_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT l.version_key AS product_key, p.product_id, p.unit_price, p.effective_start_date, count(*) AS items,
       sum(l.quantity) AS units, CAST(sum(l.subtotal) AS DECIMAL(22,2)) AS revenue
FROM linked l JOIN dim_product p ON p.product_key = l.version_key
GROUP BY 1, 2, 3, 4"""
DISCOUNT_ANALYSIS_SQL = WAREHOUSE_CTES + """,
priced AS (
  SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, p.category, l.subtotal,
         greatest(p.unit_price - l.unit_price, 0) AS off, l.quantity
  FROM linked l JOIN dim_product p ON p.product_key = l.version_key),
sums AS (
  SELECT month, category, count(*) AS items, count(*) FILTER (off > 0) AS discounted_items,
         CAST(sum(quantity * off) AS DECIMAL(22,2)) AS discount_amount, CAST(sum(subtotal) AS DECIMAL(22,2)) AS net_amount
  FROM priced GROUP BY 1, 2)
SELECT month, category, items, discounted_items, CAST(net_amount + discount_amount AS DECIMAL(22,2)) AS gross_amount,
       discount_amount, net_amount,
       CASE WHEN net_amount + discount_amount <> 0
         THEN CAST(discount_amount AS DOUBLE) / CAST(net_amount + discount_amount AS DOUBLE) END AS discount_rate
FROM sums"""
WAREHOUSE_BUILD_SQL = WAREHOUSE_CTES + """
SELECT 'dim_date' AS table_name, count(*) AS row_count, 0 AS orphan_keys FROM dim_date
UNION ALL SELECT 'dim_customer', count(*), 0 FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), 0 FROM dim_product
UNION ALL SELECT 'fact_sales', count(*),
  (SELECT count(*) FROM fact f WHERE f.date_key NOT IN (SELECT date_key FROM dim_date)
     OR f.customer_key NOT IN (SELECT customer_key FROM dim_customer)
     OR f.product_key NOT IN (SELECT product_key FROM dim_product)) FROM fact"""
TOP_PRODUCTS_SQL = WAREHOUSE_CTES + """
SELECT t.product_key, p.product_name, p.category, t.units_sold, t.revenue,
       CASE WHEN (SELECT sum(total_amount) FROM fact) <> 0 THEN
         CAST(round(CAST(t.revenue AS DECIMAL(38,6)) * 100 / (SELECT sum(total_amount) FROM fact), 2) AS DECIMAL(5,2)) END
         AS revenue_percentage
FROM (SELECT product_key, sum(quantity_sold) AS units_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
      FROM fact GROUP BY 1 ORDER BY revenue DESC, product_key LIMIT 10) t
JOIN dim_product p USING (product_key)"""
CUSTOMER_VALUE_SEGMENTS_SQL = WAREHOUSE_CTES + """
SELECT seg AS customer_segment, count(*) AS customer_count, CAST(sum(spend) AS DECIMAL(22,2)) AS total_revenue,
       CAST(round(CAST(sum(spend) AS DECIMAL(22,2)) / count(*), 2) AS DECIMAL(22,2)) AS avg_revenue_per_customer
FROM (SELECT customer_key, sum(total_amount) AS spend,
        CASE WHEN sum(total_amount) > 50000 THEN 'High Value' WHEN sum(total_amount) >= 20000 THEN 'Medium Value'
             ELSE 'Low Value' END AS seg FROM fact GROUP BY 1)
GROUP BY 1"""
ROLLUP_DATE_HIERARCHY_SQL = WAREHOUSE_CTES + """
SELECT CASE grouping(d.year, d.quarter, d.month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
         AS level,
       d.year, d.quarter, d.month AS month_num, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales,
       sum(f.quantity_sold) AS total_quantity, count(*) AS fact_count
FROM fact f JOIN dim_date d USING (date_key) GROUP BY ROLLUP (d.year, d.quarter, d.month)"""
ROLLUP_GEOGRAPHY_SQL = WAREHOUSE_CTES + """
SELECT CASE grouping(c.state, c.city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       c.state, c.city, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales,
       count(DISTINCT f.customer_key) AS customers, count(*) AS fact_count
FROM fact f LEFT JOIN dim_customer c USING (customer_key) GROUP BY ROLLUP (c.state, c.city)"""
STAR_SLICE_WEEKDAY_CATEGORY_SQL = WAREHOUSE_CTES + """
SELECT d.day_of_week, p.category, d.is_weekend, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales,
       sum(f.quantity_sold) AS total_quantity, count(DISTINCT f.order_id) AS orders
FROM fact f JOIN dim_date d USING (date_key) JOIN dim_product p USING (product_key)
WHERE d.year = 2024 GROUP BY 1, 2, 3"""
ROLLUP_PRODUCT_HIERARCHY_SQL = WAREHOUSE_CTES + """
SELECT CASE grouping(p.category, p.subcategory, f.product_key) WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory'
            WHEN 3 THEN 'category' ELSE 'all' END AS level,
       p.category, p.subcategory, f.product_key, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_sales,
       sum(f.quantity_sold) AS total_quantity, count(*) AS fact_count
FROM fact f JOIN dim_product p USING (product_key) GROUP BY ROLLUP (p.category, p.subcategory, f.product_key)"""
