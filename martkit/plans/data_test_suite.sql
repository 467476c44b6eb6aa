-- The 54 bound checks over sources, staging models and marts: failures per binding.
WITH metrics AS (
    SELECT c.customer_id, c.customer_name, c.email, c.region_code,
           count(o.order_id) AS total_orders, sum(o.order_total) AS lifetime_value
    FROM customers c
    LEFT JOIN retail_orders o ON c.customer_id = o.customer_id
    GROUP BY c.customer_id, c.customer_name, c.email, c.region_code
), dim_customers AS (
    SELECT c.customer_id, c.customer_name, c.email, c.region_code,
           coalesce(r.region_name, 'Unknown') AS region_name,
           coalesce(m.total_orders, 0) AS lifetime_orders,
           coalesce(m.lifetime_value, 0) AS lifetime_value,
           CASE WHEN m.lifetime_value > 1000 THEN 'High Value'
                WHEN m.lifetime_value BETWEEN 500 AND 1000 THEN 'Medium Value'
                WHEN m.lifetime_value > 0 THEN 'Low Value'
                ELSE 'No Orders' END AS customer_segment
    FROM customers c
    LEFT JOIN metrics m ON c.customer_id = m.customer_id
    LEFT JOIN region_codes r ON c.region_code = r.region_code
), fact_orders AS (
    SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
    FROM retail_orders
), dim_products AS (
    SELECT p.product_id,
           CASE WHEN p.price > 100 THEN 'Premium' WHEN p.price > 50 THEN 'Standard' ELSE 'Basic' END AS price_tier
    FROM products p
), period AS (
    SELECT customer_id, order_year, order_month, count(*) AS order_count,
           sum(order_total) AS total_sales,
           CAST(sum(order_total) AS DOUBLE) / nullif(count(order_total), 0) AS avg_order_value
    FROM fact_orders GROUP BY 1, 2, 3
), customer_sales_summary AS (
    SELECT p.* FROM period p JOIN dim_customers d ON p.customer_id = d.customer_id
), stg_customers AS (SELECT * FROM customers
), stg_orders AS (SELECT * FROM retail_orders
), stg_products AS (SELECT * FROM products
), customer_order_metrics AS (SELECT * FROM metrics
), results AS (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customers WHERE email IS NULL) AS failures
    UNION ALL SELECT 'retail_orders' AS table_name, 'order_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT order_id FROM retail_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'retail_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM retail_orders WHERE order_id IS NULL) AS failures
    UNION ALL SELECT 'retail_orders' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM retail_orders WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'retail_orders' AS table_name, 'order_date' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM retail_orders WHERE order_date IS NULL) AS failures
    UNION ALL SELECT 'retail_orders' AS table_name, 'order_total' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM retail_orders WHERE order_total IS NULL) AS failures
    UNION ALL SELECT 'retail_orders' AS table_name, 'order_status' AS column_name, 'accepted_values' AS "check", (SELECT count(*) FROM (SELECT order_status FROM retail_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') GROUP BY order_status)) AS failures
    UNION ALL SELECT 'retail_orders' AS table_name, 'customer_id' AS column_name, 'relationships' AS "check", (SELECT count(*) FROM retail_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)) AS failures
    UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM products WHERE product_id IS NULL) AS failures
    UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM products WHERE product_name IS NULL) AS failures
    UNION ALL SELECT 'products' AS table_name, 'price' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM products WHERE price IS NULL) AS failures
    UNION ALL SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'stg_customers' AS table_name, 'email' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM stg_customers WHERE email IS NULL) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM stg_orders WHERE order_id IS NULL) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, 'order_date' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM stg_orders WHERE order_date IS NULL) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, 'order_total' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM stg_orders WHERE order_total IS NULL) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, 'order_status' AS column_name, 'accepted_values' AS "check", (SELECT count(*) FROM (SELECT order_status FROM stg_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') GROUP BY order_status)) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, 'customer_id' AS column_name, 'relationships' AS "check", (SELECT count(*) FROM stg_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = x.customer_id)) AS failures
    UNION ALL SELECT 'stg_products' AS table_name, 'product_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg_products' AS table_name, 'product_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM stg_products WHERE product_id IS NULL) AS failures
    UNION ALL SELECT 'stg_products' AS table_name, 'product_name' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM stg_products WHERE product_name IS NULL) AS failures
    UNION ALL SELECT 'stg_products' AS table_name, 'price' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM stg_products WHERE price IS NULL) AS failures
    UNION ALL SELECT 'customer_order_metrics' AS table_name, 'customer_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT customer_id FROM customer_order_metrics WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'customer_order_metrics' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customer_order_metrics WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'customer_order_metrics' AS table_name, 'total_orders' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customer_order_metrics WHERE total_orders IS NULL) AS failures
    UNION ALL SELECT 'customer_order_metrics' AS table_name, 'lifetime_value' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customer_order_metrics WHERE lifetime_value IS NULL) AS failures
    UNION ALL SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'dim_customers' AS table_name, 'customer_segment' AS column_name, 'accepted_values' AS "check", (SELECT count(*) FROM (SELECT customer_segment FROM dim_customers WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('High Value', 'Medium Value', 'Low Value', 'No Orders') GROUP BY customer_segment)) AS failures
    UNION ALL SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM fact_orders WHERE order_id IS NULL) AS failures
    UNION ALL SELECT 'fact_orders' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM fact_orders WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'fact_orders' AS table_name, 'order_date' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM fact_orders WHERE order_date IS NULL) AS failures
    UNION ALL SELECT 'fact_orders' AS table_name, 'order_status' AS column_name, 'accepted_values' AS "check", (SELECT count(*) FROM (SELECT order_status FROM fact_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') GROUP BY order_status)) AS failures
    UNION ALL SELECT 'fact_orders' AS table_name, 'customer_id' AS column_name, 'relationships' AS "check", (SELECT count(*) FROM fact_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = x.customer_id)) AS failures
    UNION ALL SELECT 'dim_products' AS table_name, 'product_id' AS column_name, 'unique' AS "check", (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'dim_products' AS table_name, 'product_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM dim_products WHERE product_id IS NULL) AS failures
    UNION ALL SELECT 'dim_products' AS table_name, 'price_tier' AS column_name, 'accepted_values' AS "check", (SELECT count(*) FROM (SELECT price_tier FROM dim_products WHERE price_tier IS NOT NULL AND price_tier NOT IN ('Premium', 'Standard', 'Basic') GROUP BY price_tier)) AS failures
    UNION ALL SELECT 'customer_sales_summary' AS table_name, 'order_year' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customer_sales_summary WHERE order_year IS NULL) AS failures
    UNION ALL SELECT 'customer_sales_summary' AS table_name, 'order_month' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customer_sales_summary WHERE order_month IS NULL) AS failures
    UNION ALL SELECT 'customer_sales_summary' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customer_sales_summary WHERE customer_id IS NULL) AS failures
    UNION ALL SELECT 'customer_sales_summary' AS table_name, 'order_count' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customer_sales_summary WHERE order_count IS NULL) AS failures
    UNION ALL SELECT 'customer_sales_summary' AS table_name, 'total_sales' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customer_sales_summary WHERE total_sales IS NULL) AS failures
    UNION ALL SELECT 'customer_sales_summary' AS table_name, 'avg_order_value' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM customer_sales_summary WHERE avg_order_value IS NULL) AS failures
    UNION ALL SELECT 'customer_sales_summary' AS table_name, 'order_month' AS column_name, 'accepted_values' AS "check", (SELECT count(*) FROM (SELECT order_month FROM customer_sales_summary WHERE order_month IS NOT NULL AND order_month NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12) GROUP BY order_month)) AS failures
    UNION ALL SELECT 'customer_sales_summary' AS table_name, 'customer_id' AS column_name, 'relationships' AS "check", (SELECT count(*) FROM customer_sales_summary x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = x.customer_id)) AS failures
    UNION ALL SELECT 'stg_customers', NULL, 'email_format', (SELECT count(*) FROM stg_customers WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))
    UNION ALL SELECT 'fact_orders', NULL, 'order_total', (SELECT count(*) FROM fact_orders WHERE order_status IS NOT NULL AND order_status <> 'cancelled' AND order_total IS NOT NULL AND order_total <= 0)
)
SELECT table_name, CAST(column_name AS VARCHAR) AS column_name, "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM results
