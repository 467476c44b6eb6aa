-- Key values held by more than one row, per bound source key.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS value, count(*) AS occurrences
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'retail_orders', 'order_id', order_id, count(*)
FROM retail_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'products', 'product_id', product_id, count(*)
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
