-- Customers per region name and value segment, from the customer dimension.
WITH metrics AS (
    SELECT c.customer_id, count(o.order_id) AS total_orders, sum(o.order_total) AS lifetime_value,
           min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
    FROM customers c
    LEFT JOIN retail_orders o ON c.customer_id = o.customer_id
    GROUP BY c.customer_id, c.customer_name, c.email, c.region_code
), dim AS (
    SELECT c.customer_id, c.customer_name, c.email, c.phone, c.address, c.city, c.state, c.zip_code,
           c.country, c.region_code, c.created_at, c.updated_at,
           coalesce(r.region_name, 'Unknown') AS region_name,
           CAST(coalesce(m.total_orders, 0) AS BIGINT) AS lifetime_orders,
           CAST(coalesce(m.lifetime_value, 0) AS DECIMAL(20, 2)) AS lifetime_value,
           m.first_order_date, m.last_order_date,
           CASE WHEN m.lifetime_value > 1000 THEN 'High Value'
                WHEN m.lifetime_value BETWEEN 500 AND 1000 THEN 'Medium Value'
                WHEN m.lifetime_value > 0 THEN 'Low Value'
                ELSE 'No Orders' END AS customer_segment,
           :run_ts AS loaded_at
    FROM customers c
    LEFT JOIN metrics m ON c.customer_id = m.customer_id
    LEFT JOIN region_codes r ON c.region_code = r.region_code
)
SELECT region_name, customer_segment, count(DISTINCT customer_id) AS customers,
       count(*) AS dimension_rows, CAST(sum(lifetime_value) AS DECIMAL(30, 2)) AS lifetime_value
FROM dim
GROUP BY 1, 2
