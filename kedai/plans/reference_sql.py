"""Reference SQL (DuckDB dialect) for the jobs, over the four raw delivery tables.

``WAREHOUSE_CTES`` rebuilds staging, both histories, both dimensions, the fact
and the mart in plain SQL, written independently of the Spark plans; each
``*_SQL`` constant is one job's result on top of it.  ``reference_query(sql)``
joins the two.  The tests run these in DuckDB with the delivery tables
registered as views under their own names and compare with the Spark jobs.
"""

from __future__ import annotations

WAREHOUSE_CTES = r"""
web AS (
    SELECT DISTINCT file_name, pos, received_at, payload FROM web_orders
),
web_typed AS (
    SELECT file_name, pos, received_at, payload,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_keys(payload) END AS keys,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.order_id') END AS t_oid,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.customer_id') END AS t_cid,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.product_id') END AS t_pid,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.quantity') END AS t_qty,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.price') END AS t_price,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.order_date') END AS t_date
    FROM web
),
web_values AS (
    SELECT *,
           CASE WHEN t_date = 'VARCHAR' THEN json_extract_string(payload, '$.order_date')
                WHEN t_date IS NULL OR t_date = 'NULL' THEN NULL
                ELSE CAST(json_extract(payload, '$.order_date') AS VARCHAR) END AS date_text,
           CASE WHEN t_oid = 'VARCHAR' THEN json_extract_string(payload, '$.order_id') END AS order_id,
           CASE WHEN t_cid = 'VARCHAR' THEN json_extract_string(payload, '$.customer_id') END AS customer_id,
           CASE WHEN t_pid = 'VARCHAR' THEN json_extract_string(payload, '$.product_id') END AS product_id,
           CASE WHEN t_qty IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload, '$.quantity') AS INTEGER) END AS quantity,
           CASE WHEN t_price IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
                COALESCE(TRY_CAST(CAST(json_extract(payload, '$.price') AS VARCHAR) AS DECIMAL(38, 10)),
                         TRY_CAST(TRY_CAST(CAST(json_extract(payload, '$.price') AS VARCHAR) AS DOUBLE) AS DECIMAL(38, 10)))
           END AS price_exact
    FROM web_typed
),
web_dated AS (
    SELECT *,
           date_text IS NOT NULL AND date_text <> '' AS dated,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
                THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S %z') END AS order_ts
    FROM web_values
),
web_window AS (
    SELECT *,
           order_ts IS NOT NULL
           AND order_ts >= TIMESTAMPTZ '2023-01-01 00:00:00+07' AND order_ts <= TIMESTAMPTZ '2024-12-31 23:59:59+07' AS in_window,
           CASE WHEN price_exact IS NOT NULL AND price_exact = round(price_exact, 2)
                THEN TRY_CAST(price_exact AS DECIMAL(18, 2)) END AS price
    FROM web_dated
),
web_first_pos AS (
    SELECT file_name, order_id, min(pos) AS first_pos FROM web_window
    WHERE in_window AND order_id IS NOT NULL GROUP BY ALL
),
web_checked AS (
    SELECT w.*,
           (w.dated AND w.order_ts IS NULL)
           OR (w.in_window AND (
                NOT list_contains(w.keys, 'order_id') OR NOT list_contains(w.keys, 'customer_id')
                OR NOT list_contains(w.keys, 'product_id') OR NOT list_contains(w.keys, 'quantity')
                OR NOT list_contains(w.keys, 'price') OR NOT list_contains(w.keys, 'order_date')
                OR len(list_filter(w.keys, lambda k: k NOT IN ('order_id', 'customer_id', 'product_id', 'quantity', 'price', 'order_date'))) > 0
                OR len(w.keys) <> len(list_distinct(w.keys))
                OR coalesce(w.t_oid, 'VARCHAR') <> 'VARCHAR' OR coalesce(w.t_cid, 'VARCHAR') <> 'VARCHAR'
                OR coalesce(w.t_pid, 'VARCHAR') <> 'VARCHAR'
                OR (w.t_qty IS NOT NULL AND w.quantity IS NULL)
                OR (w.t_price IS NOT NULL AND w.price IS NULL)
                OR w.pos > f.first_pos)) AS bad
    FROM web_window w LEFT JOIN web_first_pos f ON w.file_name = f.file_name AND w.order_id = f.order_id
),
web_files AS (
    SELECT file_name, max(received_at) AS file_received_at, bool_or(bad) AS rejected FROM web_checked GROUP BY ALL
),
online_sales AS (
    SELECT order_id,
           arg_min(customer_id, (file_received_at, c.file_name, pos)) AS customer_id,
           arg_min(product_id, (file_received_at, c.file_name, pos)) AS product_id,
           arg_min(quantity, (file_received_at, c.file_name, pos)) AS quantity,
           arg_min(price, (file_received_at, c.file_name, pos)) AS price,
           arg_min(order_ts AT TIME ZONE 'UTC', (file_received_at, c.file_name, pos)) AS order_date,
           arg_min(c.file_name, (file_received_at, c.file_name, pos)) AS source_file
    FROM web_checked c JOIN web_files f ON c.file_name = f.file_name
    WHERE c.in_window AND NOT f.rejected
    GROUP BY order_id
),
store AS (
    SELECT DISTINCT file_name, line_no, received_at, line FROM store_lines
),
store_fields AS (
    SELECT *, list_transform(string_split(regexp_replace(line, '\r$', ''), ','),
                             lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS fields
    FROM store
),
store_headers AS (
    SELECT file_name, any_value(fields) AS header FROM store_fields WHERE line_no = 1 GROUP BY ALL
),
store_bound AS (
    SELECT s.file_name, s.line_no, s.received_at, s.fields, h.header,
           CASE WHEN coalesce(list_position(h.header, 'store_id'), 0) > 0 THEN s.fields[list_position(h.header, 'store_id')] END AS store_id,
           CASE WHEN coalesce(list_position(h.header, 'transaction_id'), 0) > 0 THEN s.fields[list_position(h.header, 'transaction_id')] END AS transaction_id,
           CASE WHEN coalesce(list_position(h.header, 'customer_id'), 0) > 0 THEN s.fields[list_position(h.header, 'customer_id')] END AS customer_id,
           CASE WHEN coalesce(list_position(h.header, 'product_id'), 0) > 0 THEN s.fields[list_position(h.header, 'product_id')] END AS product_id,
           CASE WHEN coalesce(list_position(h.header, 'quantity'), 0) > 0 THEN s.fields[list_position(h.header, 'quantity')] END AS quantity_text,
           CASE WHEN coalesce(list_position(h.header, 'price'), 0) > 0 THEN s.fields[list_position(h.header, 'price')] END AS price_text,
           trim(CASE WHEN coalesce(list_position(h.header, 'transaction_date'), 0) > 0 THEN s.fields[list_position(h.header, 'transaction_date')] END) AS date_text
    FROM store_fields s LEFT JOIN store_headers h ON s.file_name = h.file_name
    WHERE s.line_no > 1
),
store_dated AS (
    SELECT *,
           date_text IS NOT NULL AND date_text <> '' AS dated,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS transaction_date
    FROM store_bound
),
store_window AS (
    SELECT *, transaction_date IS NOT NULL AND transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' AS in_window
    FROM store_dated
),
store_first_line AS (
    SELECT file_name, transaction_id, min(line_no) AS first_line FROM store_window
    WHERE in_window AND transaction_id IS NOT NULL GROUP BY ALL
),
store_checked AS (
    SELECT w.*,
           (w.dated AND w.transaction_date IS NULL)
           OR (w.in_window AND (
                len(w.fields) <> len(w.header) OR list_contains(w.fields, '')
                OR (w.quantity_text <> '' AND NOT regexp_full_match(w.quantity_text, '-?[0-9]+'))
                OR (w.price_text <> '' AND NOT regexp_full_match(w.price_text, '-?[0-9]+(\.[0-9]{1,2})?'))
                OR w.line_no > f.first_line)) AS bad
    FROM store_window w LEFT JOIN store_first_line f ON w.file_name = f.file_name AND w.transaction_id = f.transaction_id
),
store_files AS (
    SELECT f.file_name, f.file_received_at,
           coalesce(h.header_bad, false) OR coalesce(l.lines_bad, false) AS rejected
    FROM (SELECT file_name, max(received_at) AS file_received_at FROM store GROUP BY ALL) f
    LEFT JOIN (SELECT file_name, bool_or(list_sort(fields) <> ['customer_id', 'price', 'product_id', 'quantity',
                                                               'store_id', 'transaction_date', 'transaction_id']) AS header_bad
               FROM store_fields WHERE line_no = 1 GROUP BY ALL) h ON f.file_name = h.file_name
    LEFT JOIN (SELECT file_name, bool_or(bad) AS lines_bad FROM store_checked GROUP BY ALL) l ON f.file_name = l.file_name
),
offline_sales AS (
    SELECT transaction_id,
           arg_min(store_id, (file_received_at, c.file_name, line_no)) AS store_id,
           arg_min(customer_id, (file_received_at, c.file_name, line_no)) AS customer_id,
           arg_min(product_id, (file_received_at, c.file_name, line_no)) AS product_id,
           arg_min(TRY_CAST(quantity_text AS INTEGER), (file_received_at, c.file_name, line_no)) AS quantity,
           arg_min(CAST(price_text AS DECIMAL(18, 2)), (file_received_at, c.file_name, line_no)) AS price,
           arg_min(transaction_date, (file_received_at, c.file_name, line_no)) AS transaction_date,
           arg_min(c.file_name, (file_received_at, c.file_name, line_no)) AS source_file
    FROM store_checked c JOIN store_files f ON c.file_name = f.file_name
    WHERE c.in_window AND NOT f.rejected
    GROUP BY transaction_id
),
sheets AS (
    SELECT DISTINCT file_name, loaded_at, row_no, customer_id, name, email, registration_date FROM customer_sheets
),
sheets_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(registration_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(registration_date, '%Y-%m-%d') END AS reg
    FROM sheets
),
sheets_accepted AS (
    SELECT p.* FROM sheets_parsed p
    WHERE p.file_name NOT IN (
        SELECT file_name FROM sheets_parsed
        WHERE customer_id IS NULL OR name IS NULL OR email IS NULL
           OR (registration_date IS NOT NULL AND registration_date <> '' AND reg IS NULL))
),
customer_steps AS (
    SELECT customer_id, file_name, loaded_at AT TIME ZONE 'UTC' AS now,
           arg_min(name, row_no) AS name, arg_min(email, row_no) AS email, arg_min(reg, row_no) AS registration_date,
           count(DISTINCT (name, email)) > 1 AS multi
    FROM sheets_accepted GROUP BY ALL
),
customer_events AS (
    SELECT * FROM (
        SELECT *, row_number() OVER w AS rn, lag(name) OVER w AS prev_name, lag(email) OVER w AS prev_email
        FROM customer_steps WINDOW w AS (PARTITION BY customer_id ORDER BY now, file_name))
    WHERE rn = 1 OR multi OR name IS DISTINCT FROM prev_name OR email IS DISTINCT FROM prev_email
),
customer_history AS (
    SELECT sha256(customer_id || chr(1) || CAST(now AS VARCHAR)) AS record_id, customer_id, name, email,
           registration_date, now AS valid_from,
           lead(now) OVER (PARTITION BY customer_id ORDER BY now, file_name) AS valid_to
    FROM customer_events
),
customers AS (
    SELECT customer_id, name, email, registration_date FROM customer_history WHERE valid_to IS NULL
),
catalogues AS (
    SELECT DISTINCT file_name, loaded_at, row_no, product_id, product_name, category, price FROM product_sheets
),
catalogues_accepted AS (
    SELECT * FROM catalogues
    WHERE file_name NOT IN (SELECT file_name FROM catalogues
                            WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL OR price IS NULL)
),
product_steps AS (
    SELECT product_id, file_name, loaded_at AT TIME ZONE 'UTC' AS now,
           arg_min(product_name, row_no) AS product_name, arg_min(category, row_no) AS category,
           arg_min(CAST(price AS DECIMAL(18, 2)), row_no) AS price,
           count(DISTINCT (product_name, category, price)) > 1 AS multi
    FROM catalogues_accepted GROUP BY ALL
),
product_events AS (
    SELECT * FROM (
        SELECT *, row_number() OVER w AS rn, lag(product_name) OVER w AS prev_name,
               lag(category) OVER w AS prev_category, lag(price) OVER w AS prev_price
        FROM product_steps WINDOW w AS (PARTITION BY product_id ORDER BY now, file_name))
    WHERE rn = 1 OR multi OR product_name IS DISTINCT FROM prev_name OR category IS DISTINCT FROM prev_category
       OR price IS DISTINCT FROM prev_price
),
product_history AS (
    SELECT sha256(product_id || chr(1) || CAST(now AS VARCHAR)) AS record_id, product_id, product_name, category,
           price, now AS valid_from,
           lead(now) OVER (PARTITION BY product_id ORDER BY now, file_name) AS valid_to
    FROM product_events
),
products AS (
    SELECT product_id, product_name, category, price FROM product_history WHERE valid_to IS NULL
),
sales AS (
    SELECT order_id, customer_id, product_id, quantity, price, 'ONLINE' AS transaction_type,
           'ONLINE STORE' AS store_id, CAST(order_date AS DATE) AS order_date
    FROM online_sales
    UNION ALL
    SELECT transaction_id, customer_id, product_id, quantity, price, 'OFFLINE', store_id, transaction_date
    FROM offline_sales
),
fact_sales AS (
    SELECT s.order_id, s.customer_id, c.name AS customer_name, s.product_id, p.product_name, s.quantity, s.price,
           s.transaction_type, s.store_id, s.order_date
    FROM sales s LEFT JOIN customers c ON s.customer_id = c.customer_id
    LEFT JOIN products p ON s.product_id = p.product_id
),
mart_sales_daily AS (
    SELECT order_date, product_id, product_name, customer_name, transaction_type, store_id,
           CAST(sum(quantity) AS INTEGER) AS total_quantity, CAST(sum(price) AS DECIMAL(18, 2)) AS total_price_paid,
           count(DISTINCT order_id) AS total_order
    FROM fact_sales GROUP BY ALL
),
fact_categories AS (
    SELECT f.*, p.category FROM fact_sales f LEFT JOIN products p ON f.product_id = p.product_id
),
ranked_months AS (
    SELECT year_, month_, row_number() OVER (ORDER BY year_ DESC NULLS FIRST, month_ DESC NULLS FIRST) AS month_rank
    FROM (SELECT DISTINCT year(order_date) AS year_, month(order_date) AS month_ FROM fact_sales)
)
"""

LOAD_ONLINE_SALES_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, order_date, source_file FROM online_sales
"""

LOAD_OFFLINE_SALES_SQL = """
SELECT transaction_id, store_id, customer_id, product_id, quantity, price, transaction_date, source_file
FROM offline_sales
"""

LOAD_CUSTOMER_HISTORY_SQL = "SELECT * FROM customer_history"
LOAD_CUSTOMERS_SQL = "SELECT * FROM customers"
LOAD_PRODUCT_HISTORY_SQL = "SELECT * FROM product_history"
LOAD_PRODUCTS_SQL = "SELECT * FROM products"
LOAD_FACT_SALES_SQL = "SELECT * FROM fact_sales"
LOAD_MART_SALES_DAILY_SQL = "SELECT * FROM mart_sales_daily"

MONTHLY_REVENUE_SQL = """
SELECT year(order_date) AS year_, month(order_date) AS month_, transaction_type, store_id,
       CAST(sum(price) AS DECIMAL(18, 2)) AS total_revenue
FROM fact_sales GROUP BY ALL ORDER BY 1, 2
"""

TOP_CATEGORIES_SQL = """
SELECT category, total_order, rank_total_order FROM (
    SELECT category, count(DISTINCT order_id) AS total_order,
           CAST(row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, category ASC NULLS LAST) AS INTEGER)
               AS rank_total_order
    FROM fact_categories
    WHERE (year(order_date), month(order_date)) IN (SELECT (year_, month_) FROM ranked_months WHERE month_rank <= 3)
    GROUP BY category)
WHERE rank_total_order <= 5 ORDER BY rank_total_order
"""

NEW_CUSTOMER_TIERS_SQL = """
SELECT customer_id, total_purchase,
       CASE WHEN total_purchase <= 500 THEN 'Low' WHEN total_purchase <= 2000 THEN 'Medium'
            WHEN total_purchase > 2000 THEN 'High' END AS purchase_category
FROM (SELECT customer_id, min(order_date) AS first_order, CAST(sum(price) AS DECIMAL(18, 2)) AS total_purchase
      FROM fact_sales GROUP BY customer_id)
WHERE (year(first_order), month(first_order)) IN (SELECT (year_, month_) FROM ranked_months WHERE month_rank <= 6)
"""

DAILY_STORE_SALES_SQL = """
SELECT order_date, transaction_type, store_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM fact_sales GROUP BY ALL
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT customer_id, count(*) AS sales, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue, min(order_date) AS first_order,
       max(order_date) AS last_order, count(DISTINCT transaction_type) AS channels
FROM fact_sales GROUP BY customer_id
"""

REPEAT_PURCHASE_RATE_SQL = """
SELECT date_trunc('month', first_day)::DATE AS first_month, count(*) AS new_customers,
       count(*) FILTER (WHERE days >= 2) AS repeaters,
       (count(*) FILTER (WHERE days >= 2))::DOUBLE / count(*) AS repeat_rate
FROM (SELECT customer_id, min(order_date) AS first_day, count(DISTINCT order_date) AS days
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_id)
GROUP BY ALL
"""

CATEGORY_SHARE_BY_MONTH_SQL = """
SELECT year_, month_, category, revenue, (revenue / sum(revenue) OVER (PARTITION BY year_, month_))::DOUBLE AS share
FROM (SELECT year(order_date) AS year_, month(order_date) AS month_, category,
             CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
      FROM fact_categories GROUP BY ALL)
"""

STORE_RANK_BY_MONTH_SQL = """
SELECT year_, month_, store_id, revenue,
       CAST(rank() OVER (PARTITION BY year_, month_ ORDER BY revenue DESC) AS INTEGER) AS store_rank
FROM (SELECT year(order_date) AS year_, month(order_date) AS month_, store_id,
             CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
      FROM fact_sales WHERE transaction_type = 'OFFLINE' GROUP BY ALL)
"""

HOURLY_SALES_PROFILE_SQL = """
SELECT isodow(local_ts) AS weekday, hour(local_ts) AS hour, count(*) AS orders,
       CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM (SELECT price, timezone('Asia/Jakarta', timezone('UTC', order_date)) AS local_ts FROM online_sales
      WHERE order_date IS NOT NULL)
GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, product_rank, product_id, product_name, revenue FROM (
    SELECT p.category, r.product_id, p.product_name, r.revenue,
           CAST(row_number() OVER (PARTITION BY p.category ORDER BY r.revenue DESC, r.product_id) AS INTEGER)
               AS product_rank
    FROM (SELECT product_id, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue FROM fact_sales GROUP BY ALL) r
    JOIN products p ON r.product_id = p.product_id)
WHERE product_rank <= 3
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
WITH m AS (
    SELECT year(order_date) AS year_, month(order_date) AS month_, transaction_type,
           CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
    FROM fact_sales GROUP BY ALL)
SELECT a.year_, a.month_, a.transaction_type, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 THEN ((a.revenue - b.revenue) / b.revenue * 100)::DOUBLE END
           AS growth_pct
FROM m a LEFT JOIN m b ON a.transaction_type = b.transaction_type
     AND b.year_ * 12 + b.month_ = a.year_ * 12 + a.month_ - 1
"""

CHANNEL_SWITCHERS_SQL = """
SELECT customer_id,
       min(order_date) FILTER (WHERE transaction_type = 'ONLINE') AS first_online,
       min(order_date) FILTER (WHERE transaction_type = 'OFFLINE') AS first_offline,
       CAST(sum(price) FILTER (WHERE transaction_type = 'ONLINE') AS DECIMAL(18, 2)) AS online_revenue,
       CAST(sum(price) FILTER (WHERE transaction_type = 'OFFLINE') AS DECIMAL(18, 2)) AS offline_revenue
FROM fact_sales GROUP BY customer_id
HAVING count(*) FILTER (WHERE transaction_type = 'ONLINE') > 0 AND count(*) FILTER (WHERE transaction_type = 'OFFLINE') > 0
"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
WITH firsts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS first_month
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_id)
SELECT f.first_month, count(DISTINCT f.customer_id) AS new_customers,
       CAST(sum(s.price) AS DECIMAL(18, 2)) AS first_month_revenue
FROM firsts f JOIN fact_sales s ON s.customer_id = f.customer_id
     AND date_trunc('month', s.order_date)::DATE = f.first_month
GROUP BY f.first_month
"""

REGISTRATION_TO_FIRST_ORDER_SQL = """
SELECT c.customer_id, CAST(c.registration_date AS DATE) AS registered, f.first_order,
       CAST(f.first_order - CAST(c.registration_date AS DATE) AS INTEGER) AS days_to_first_order
FROM customers c JOIN (SELECT customer_id, min(order_date) AS first_order FROM fact_sales GROUP BY ALL) f
     ON c.customer_id = f.customer_id
WHERE c.registration_date IS NOT NULL AND f.first_order IS NOT NULL
"""

CATEGORY_CUSTOMER_REACH_SQL = """
SELECT year(order_date) AS year_, month(order_date) AS month_, category,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM fact_categories GROUP BY ALL
"""

UNKNOWN_DIMENSION_KEYS_SQL = """
SELECT 'customer' AS dimension, customer_id AS key_value, count(*) AS sales,
       CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
FROM fact_sales WHERE customer_id NOT IN (SELECT customer_id FROM customers) OR customer_id IS NULL GROUP BY ALL
UNION ALL
SELECT 'product', product_id, count(*), CAST(sum(price) AS DECIMAL(18, 2))
FROM fact_sales WHERE product_id NOT IN (SELECT product_id FROM products) OR product_id IS NULL GROUP BY ALL
"""

CROSS_CHANNEL_ID_CONFLICTS_SQL = """
SELECT o.order_id AS sale_id, o.source_file AS online_file, s.source_file AS offline_file,
       o.price AS online_price, s.price AS offline_price
FROM online_sales o JOIN offline_sales s ON o.order_id = s.transaction_id
"""

CUSTOMER_AS_OF_SQL = """
SELECT customer_id, name, email, registration_date FROM customer_history
WHERE valid_from <= TIMESTAMP '2024-06-30 17:00:00' AND (valid_to IS NULL OR TIMESTAMP '2024-06-30 17:00:00' < valid_to)
"""

REVENUE_RECONCILIATION_SQL = """
WITH sides AS (
    SELECT year(CAST(order_date AS DATE)) AS year_, month(CAST(order_date AS DATE)) AS month_, price AS s,
           0 AS f, 0 AS m FROM online_sales
    UNION ALL SELECT year(transaction_date), month(transaction_date), price, 0, 0 FROM offline_sales
    UNION ALL SELECT year(order_date), month(order_date), 0, price, 0 FROM fact_sales
    UNION ALL SELECT year(order_date), month(order_date), 0, 0, total_price_paid FROM mart_sales_daily)
SELECT year_, month_, CAST(sum(s) AS DECIMAL(18, 2)) AS staging_revenue, CAST(sum(f) AS DECIMAL(18, 2)) AS fact_revenue,
       CAST(sum(m) AS DECIMAL(18, 2)) AS mart_revenue, sum(s) = sum(f) AND sum(f) = sum(m) AS agrees
FROM sides GROUP BY ALL
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM fact_sales
    WHERE order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS months_since, s.cohort_size,
       count(*) AS active
FROM months m JOIN cohorts c ON m.customer_id = c.customer_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY ALL
"""

CUSTOMER_PURCHASE_GAPS_SQL = """
SELECT customer_id, count(*) AS buying_days, avg(gap)::DOUBLE AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM fact_sales WHERE order_date IS NOT NULL))
GROUP BY customer_id HAVING count(*) >= 2
"""

DORMANT_CUSTOMERS_SQL = """
SELECT f.customer_id, max(f.order_date) AS last_order, CAST(sum(f.price) AS DECIMAL(18, 2)) AS revenue,
       any_value(c.email) AS email
FROM fact_sales f LEFT JOIN customers c ON f.customer_id = c.customer_id
GROUP BY f.customer_id
HAVING count(*) FILTER (WHERE (year(f.order_date), month(f.order_date)) IN
                        (SELECT (year_, month_) FROM ranked_months WHERE month_rank <= 3)) = 0
"""

ROLLING_28DAY_REVENUE_SQL = """
WITH daily AS (
    SELECT order_date AS day, sum(price) AS revenue FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL),
days AS (
    SELECT CAST(d AS DATE) AS day FROM (SELECT min(day) AS lo, max(day) AS hi FROM daily),
    LATERAL unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d))
SELECT d.day, CAST(coalesce(x.revenue, 0) AS DECIMAL(18, 2)) AS day_revenue,
       CAST(sum(coalesce(x.revenue, 0)) OVER (ORDER BY d.day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
            AS DECIMAL(18, 2)) AS revenue_28d
FROM days d LEFT JOIN daily x ON d.day = x.day
"""

REVENUE_RESTATEMENTS_SQL = """
WITH arrivals AS (
    SELECT 'ONLINE' AS channel, file_name, max(received_at) AS received_at FROM web_orders GROUP BY ALL
    UNION ALL SELECT 'OFFLINE', file_name, max(received_at) FROM store_lines GROUP BY ALL),
received AS (
    SELECT 'ONLINE' AS channel, source_file, CAST(order_date AS DATE) AS sold, price FROM online_sales
    UNION ALL SELECT 'OFFLINE', source_file, transaction_date, price FROM offline_sales)
SELECT CAST(date_trunc('month', sold) AS DATE) AS sale_month, CAST(date_trunc('month', received_at) AS DATE) AS received_month,
       count(*) AS sales, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(sum(price)) OVER (PARTITION BY CAST(date_trunc('month', sold) AS DATE)
                                  ORDER BY CAST(date_trunc('month', received_at) AS DATE)) AS DECIMAL(18, 2)) AS revenue_to_date
FROM received r JOIN arrivals a ON r.channel = a.channel AND r.source_file = a.file_name GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "load_online_sales": LOAD_ONLINE_SALES_SQL,
    "load_offline_sales": LOAD_OFFLINE_SALES_SQL,
    "load_customer_history": LOAD_CUSTOMER_HISTORY_SQL,
    "load_customers": LOAD_CUSTOMERS_SQL,
    "load_product_history": LOAD_PRODUCT_HISTORY_SQL,
    "load_products": LOAD_PRODUCTS_SQL,
    "load_fact_sales": LOAD_FACT_SALES_SQL,
    "load_mart_sales_daily": LOAD_MART_SALES_DAILY_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "new_customer_tiers": NEW_CUSTOMER_TIERS_SQL,
    "daily_store_sales": DAILY_STORE_SALES_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "category_share_by_month": CATEGORY_SHARE_BY_MONTH_SQL,
    "store_rank_by_month": STORE_RANK_BY_MONTH_SQL,
    "hourly_sales_profile": HOURLY_SALES_PROFILE_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "month_over_month_growth": MONTH_OVER_MONTH_GROWTH_SQL,
    "channel_switchers": CHANNEL_SWITCHERS_SQL,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH_SQL,
    "registration_to_first_order": REGISTRATION_TO_FIRST_ORDER_SQL,
    "category_customer_reach": CATEGORY_CUSTOMER_REACH_SQL,
    "unknown_dimension_keys": UNKNOWN_DIMENSION_KEYS_SQL,
    "cross_channel_id_conflicts": CROSS_CHANNEL_ID_CONFLICTS_SQL,
    "customer_as_of": CUSTOMER_AS_OF_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION_SQL,
    "customer_purchase_gaps": CUSTOMER_PURCHASE_GAPS_SQL,
    "dormant_customers": DORMANT_CUSTOMERS_SQL,
    "rolling_28day_revenue": ROLLING_28DAY_REVENUE_SQL,
    "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
}


def reference_query(sql: str) -> str:
    """A job's reference SQL on top of the warehouse built from the raw tables."""
    body = sql.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {WAREHOUSE_CTES.strip()},\n{body[5:]}"
    return f"WITH {WAREHOUSE_CTES.strip()}\n{body}"
