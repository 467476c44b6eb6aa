-- Monthly and lifetime sales per customer, each order once in its latest version.
WITH best AS (
    SELECT * FROM retail_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_total DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), lifetime AS (
    SELECT customer_id, count(*) AS lifetime_orders,
           CAST(coalesce(sum(order_total), 0) AS DECIMAL(20, 2)) AS lifetime_value
    FROM best GROUP BY customer_id
)
SELECT customer_id, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS order_count, CAST(sum(order_total) AS DECIMAL(20, 2)) AS total_sales,
       CAST(sum(order_total) AS DOUBLE) / nullif(count(order_total), 0) AS avg_order_value,
       min(order_date) AS first_order_in_period, max(order_date) AS last_order_in_period,
       lifetime_orders, lifetime_value,
       CASE WHEN lifetime_value > 1000 THEN 'High Value' WHEN lifetime_value >= 500 THEN 'Medium Value'
            WHEN lifetime_value > 0 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment
FROM best JOIN lifetime USING (customer_id)
GROUP BY ALL
