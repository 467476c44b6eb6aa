-- Orders whose customer_id matches no customer.
SELECT o.order_id, o.customer_id
FROM retail_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
