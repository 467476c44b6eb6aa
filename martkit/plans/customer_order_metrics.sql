-- Per customer (id, name, email, region code) over the customer/order pairs.
SELECT c.customer_id, c.customer_name, c.email, c.region_code,
       count(o.order_id) AS total_orders,
       CAST(sum(o.order_total) AS DECIMAL(20, 2)) AS lifetime_value,
       min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date,
       CAST(date_diff('day', min(o.order_date), max(o.order_date)) AS INTEGER) AS customer_tenure_days
FROM customers c
LEFT JOIN retail_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.customer_name, c.email, c.region_code
