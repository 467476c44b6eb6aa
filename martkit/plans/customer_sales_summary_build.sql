-- Marketing summary over the raw tables: per customer and month with orders, the period figures
-- and the customer's lifetime figures from the customer dimension. :run_ts is the load time.
WITH metrics AS (
    SELECT c.customer_id, c.customer_name, c.email, c.region_code,
           count(o.order_id) AS total_orders,
           sum(o.order_total) AS lifetime_value
    FROM customers c
    LEFT JOIN retail_orders o ON c.customer_id = o.customer_id
    GROUP BY c.customer_id, c.customer_name, c.email, c.region_code
), dim AS (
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
), period AS (
    SELECT customer_id,
           CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(month(order_date) AS INTEGER) AS order_month,
           count(*) AS order_count,
           sum(order_total) AS total_sales,
           CAST(sum(order_total) AS DOUBLE) / nullif(count(order_total), 0) AS avg_order_value
    FROM retail_orders
    GROUP BY 1, 2, 3
)
SELECT p.order_year, p.order_month, p.customer_id, d.customer_name, d.email, d.region_code,
       d.region_name, d.customer_segment, CAST(p.order_count AS BIGINT) AS order_count,
       CAST(p.total_sales AS DECIMAL(20, 2)) AS total_sales, p.avg_order_value,
       CAST(d.lifetime_orders AS BIGINT) AS lifetime_orders,
       CAST(d.lifetime_value AS DECIMAL(20, 2)) AS lifetime_value,
       :run_ts AS loaded_at
FROM period p
JOIN dim d ON p.customer_id = d.customer_id
