-- Rows stored in each mart by the daily build.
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
)
SELECT 'dim_customers' AS table_name, count(*) AS record_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL SELECT 'fact_orders', count(*) FROM retail_orders
UNION ALL SELECT 'customer_sales_summary', count(*) FROM customer_sales_summary
