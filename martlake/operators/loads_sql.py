"""The cleaning load restated as one SQL text, for checking the Spark jobs.

``CLEANING_LOAD_CTES`` defines, over the raw input tables, the views
``ctag`` (customer rows with outcome), ``customers``, ``cmap``, ``ptag``,
``products``, ``pmap``, ``stag`` (sales lines with outcome), ``kept``,
``orders`` and ``items``.  Reports append their final SELECT to it.
"""

from martlake.functions import sql_text as S

CLEANING_LOAD_CTES = f"""
WITH
c0 AS (SELECT *, row_number() OVER (ORDER BY source_file, line_number) AS rn FROM raw_customers),
c1 AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY source_file, line_number, rn) = 1 AS is_first FROM c0),
c2 AS (
  SELECT *,
    CASE WHEN NOT is_first THEN 'duplicate' WHEN email IS NULL THEN 'missing_email' END AS outcome0,
    {S.mixed_date('registration_date')} AS reg,
    {S.phone('phone')} AS ph,
    {S.email_key('email')} AS m
  FROM c1),
stored_keys AS (SELECT {S.email_key('email')} AS m, min(customer_id) AS skey FROM stored_customers GROUP BY 1),
surv AS (SELECT c2.*, sk.skey FROM c2 LEFT JOIN stored_keys sk USING (m) WHERE c2.outcome0 IS NULL),
unm AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY source_file, line_number, rn) AS mrank
        FROM surv WHERE skey IS NULL),
newc AS (SELECT rn, m, (SELECT coalesce(max(customer_id), 0) FROM stored_customers)
                 + row_number() OVER (ORDER BY source_file, line_number, rn) AS ckey
         FROM unm WHERE mrank = 1),
ctag AS (
  SELECT c2.rn, c2.source_file, c2.line_number, c2.customer_id AS src_id, c2.first_name, c2.last_name, c2.email,
    c2.ph, c2.city, c2.reg,
    CASE WHEN c2.outcome0 IS NOT NULL THEN c2.outcome0 WHEN own.rn IS NOT NULL THEN NULL ELSE 'existing' END AS outcome,
    CASE WHEN c2.outcome0 IS NULL THEN coalesce(sk.skey, nb.ckey) END AS ckey,
    c2.outcome0 IS NULL AND c2.reg IS NULL AS filled
  FROM c2
  LEFT JOIN stored_keys sk ON c2.outcome0 IS NULL AND sk.m = c2.m
  LEFT JOIN newc own ON own.rn = c2.rn
  LEFT JOIN newc nb ON c2.outcome0 IS NULL AND sk.skey IS NULL AND nb.m = c2.m),
customers AS (
  SELECT customer_id, first_name, last_name, email, phone, city, registration_date FROM stored_customers
  UNION ALL
  SELECT ckey, first_name, last_name, email, ph, city, reg FROM ctag WHERE outcome IS NULL AND ckey IS NOT NULL),
cmap AS (
  SELECT src_id, ckey FROM (
    SELECT src_id, ckey, row_number() OVER (PARTITION BY src_id ORDER BY source_file DESC, line_number DESC, rn DESC) AS r
    FROM ctag WHERE ckey IS NOT NULL) WHERE r = 1),
p0 AS (SELECT *, row_number() OVER (ORDER BY source_file, line_number) AS rn FROM raw_products),
p1 AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_file, line_number, rn) = 1 AS is_first,
    {S.title('category')} AS cat, {S.whole('stock_quantity')} AS stock, {S.money('price')} AS pr
  FROM p0),
ptag AS (
  SELECT *,
    CASE WHEN NOT is_first THEN 'duplicate' WHEN cat IS NULL THEN 'missing_category'
         WHEN pr IS NULL THEN 'missing_price' END AS outcome,
    is_first AND cat IS NOT NULL AND stock IS NULL AS filled
  FROM p1),
pk AS (SELECT *, row_number() OVER (ORDER BY source_file, line_number, rn) AS pkey FROM ptag WHERE outcome IS NULL),
products AS (SELECT pkey AS product_id, product_name, cat AS category, pr AS price,
                    coalesce(stock, 0) AS stock_quantity FROM pk),
pmap AS (SELECT product_id AS src_id, pkey FROM pk),
s0 AS (SELECT *, row_number() OVER (ORDER BY source_file, line_number) AS rn FROM raw_sales),
s1 AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, customer_id, product_id, {S.numeric_key('quantity')}, {S.numeric_key('unit_price')},
                 transaction_date, status
    ORDER BY source_file, line_number, rn) = 1 AS is_first
  FROM s0),
s2 AS (
  SELECT s1.*, cm.ckey, pm.pkey, {S.mixed_date('s1.transaction_date')} AS sd,
         {S.whole('s1.quantity')} AS q, {S.money('s1.unit_price')} AS p
  FROM s1 LEFT JOIN cmap cm ON cm.src_id = s1.customer_id LEFT JOIN pmap pm ON pm.src_id = s1.product_id),
stag AS (
  SELECT *,
    CASE WHEN NOT is_first THEN 'duplicate'
         WHEN ckey IS NULL OR pkey IS NULL THEN 'orphan_record_missing_parent'
         WHEN sd IS NULL THEN 'invalid_transaction_date'
         WHEN transaction_id IS NULL THEN 'missing_transaction_id'
         WHEN q IS NULL THEN 'invalid_quantity'
         WHEN p IS NULL THEN 'invalid_price'
         WHEN TRY_CAST(q * p AS DECIMAL(12,2)) IS NULL THEN 'oversize_amount' END AS outcome
  FROM s2),
kept AS (SELECT *, CAST(q * p AS DECIMAL(12,2)) AS subtotal FROM stag WHERE outcome IS NULL),
firstline AS (
  SELECT transaction_id, ckey AS cust, sd AS odate FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, line_number, rn) AS r FROM kept)
  WHERE r = 1),
ordagg AS (SELECT transaction_id, CAST(sum(subtotal) AS DECIMAL(14,2)) AS total_amount, count(*) AS line_count
           FROM kept GROUP BY 1),
orders AS (
  SELECT row_number() OVER (ORDER BY f.transaction_id) AS order_id, f.transaction_id, f.cust AS customer_id,
         f.odate AS order_date, a.total_amount, 'Completed' AS status, a.line_count
  FROM firstline f JOIN ordagg a USING (transaction_id)),
items AS (
  SELECT row_number() OVER (ORDER BY k.transaction_id, k.source_file, k.line_number, k.rn) AS order_item_id,
         o.order_id, k.transaction_id, o.customer_id, k.pkey AS product_id, o.order_date, k.q AS quantity,
         k.p AS unit_price, k.subtotal, o.total_amount AS order_total, 'Completed' AS status,
         k.customer_id AS source_customer_id, k.product_id AS source_product_id, k.status AS source_status
  FROM kept k JOIN orders o USING (transaction_id)),
outcomes AS (
  SELECT 'customers' AS source, outcome, filled FROM ctag
  UNION ALL SELECT 'products', outcome, filled FROM ptag
  UNION ALL SELECT 'sales', outcome, false FROM stag)
"""

ETL_REPORT_SQL = CLEANING_LOAD_CTES + """
SELECT s.source,
  count(o.source) AS records_read,
  count(*) FILTER (WHERE o.outcome = 'duplicate') AS duplicates_removed,
  count(*) FILTER (WHERE o.filled) AS missing_filled,
  count(*) FILTER (WHERE o.outcome NOT IN ('duplicate', 'existing')) AS records_dropped,
  count(*) FILTER (WHERE o.outcome = 'existing') AS existing_matched,
  count(*) FILTER (WHERE o.source IS NOT NULL AND o.outcome IS NULL) AS records_loaded,
  count(*) FILTER (WHERE o.filled) + count(*) FILTER (WHERE o.outcome NOT IN ('duplicate', 'existing')) AS issues_handled,
  CASE WHEN count(o.source) > 0 THEN CAST(round(100.0 * count(*) FILTER (WHERE o.source IS NOT NULL AND o.outcome IS NULL)
       / count(o.source), 2) AS DECIMAL(5,2)) END AS success_rate
FROM (VALUES ('customers'), ('products'), ('sales')) s(source) LEFT JOIN outcomes o USING (source)
GROUP BY s.source
"""

ETL_DROP_REASONS_SQL = CLEANING_LOAD_CTES + """
SELECT source, reason, sum(n) AS rows_dropped FROM (
  SELECT source, outcome AS reason, count(*) AS n FROM outcomes
  WHERE outcome IS NOT NULL AND outcome NOT IN ('duplicate', 'existing') GROUP BY 1, 2
  UNION ALL SELECT * FROM (VALUES ('customers', 'missing_email', 0), ('products', 'missing_price', 0),
                                  ('sales', 'orphan_record_missing_parent', 0)) z(source, reason, n))
GROUP BY 1, 2
"""

ETL_CUSTOMERS_SQL = CLEANING_LOAD_CTES + "SELECT * FROM customers"
ETL_PRODUCTS_SQL = CLEANING_LOAD_CTES + "SELECT * FROM products"
ETL_SALES_SQL = CLEANING_LOAD_CTES + """
SELECT order_item_id, order_id, transaction_id, customer_id, product_id, order_date, quantity, unit_price, subtotal,
       order_total, status FROM items"""
BUILD_ORDERS_SQL = CLEANING_LOAD_CTES + "SELECT * FROM orders"

ETL_REJECT_QUARANTINE_SQL = CLEANING_LOAD_CTES + """
SELECT 'customers' AS source, c.source_file, c.line_number, c.outcome,
       CAST(to_json({'customer_id': r.customer_id, 'first_name': r.first_name, 'last_name': r.last_name,
                     'email': r.email, 'phone': r.phone, 'city': r.city,
                     'registration_date': r.registration_date}) AS VARCHAR) AS raw_row
FROM ctag c JOIN c0 r USING (rn) WHERE c.outcome IS NOT NULL
UNION ALL
SELECT 'products', source_file, line_number, outcome,
       CAST(to_json({'product_id': product_id, 'product_name': product_name, 'category': category, 'price': price,
                     'stock_quantity': stock_quantity}) AS VARCHAR)
FROM ptag WHERE outcome IS NOT NULL
UNION ALL
SELECT 'sales', source_file, line_number, outcome,
       CAST(to_json({'transaction_id': transaction_id, 'customer_id': customer_id, 'product_id': product_id,
                     'quantity': quantity, 'unit_price': unit_price, 'transaction_date': transaction_date,
                     'status': status}) AS VARCHAR)
FROM stag WHERE outcome IS NOT NULL
"""

DROP_ORPHANS_SQL = CLEANING_LOAD_CTES + """
SELECT r.source_file, r.line_number, r.customer_id, r.product_id,
  CASE WHEN cm.src_id IS NOT NULL AND pm.src_id IS NOT NULL THEN NULL
       WHEN pm.src_id IS NOT NULL THEN 'customer' WHEN cm.src_id IS NOT NULL THEN 'product' ELSE 'both' END
    AS missing_parent
FROM raw_sales r LEFT JOIN cmap cm ON cm.src_id = r.customer_id LEFT JOIN pmap pm ON pm.src_id = r.product_id
"""
