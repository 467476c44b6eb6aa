-- Customers paired with each of their orders; customers without orders once with null order columns.
SELECT c.customer_id, c.customer_name, c.email, c.region_code,
       o.order_id, o.order_date, o.order_status, o.order_total
FROM customers c
LEFT JOIN retail_orders o ON c.customer_id = o.customer_id
