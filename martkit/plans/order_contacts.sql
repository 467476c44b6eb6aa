SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.order_total,
       c.customer_name, c.email, c.region_code
FROM retail_orders o
LEFT JOIN customers c ON o.customer_id = c.customer_id
