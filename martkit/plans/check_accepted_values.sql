-- Order statuses outside the accepted list (exact match), with their row counts.
SELECT 'retail_orders' AS table_name, 'order_status' AS column_name, order_status AS value, count(*) AS occurrences
FROM retail_orders
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
GROUP BY order_status
