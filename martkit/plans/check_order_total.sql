-- Non-cancelled orders with a total of zero or less.
SELECT order_id, order_status, order_total
FROM retail_orders
WHERE order_status IS NOT NULL AND order_status <> 'cancelled'
  AND order_total IS NOT NULL AND order_total <= 0
