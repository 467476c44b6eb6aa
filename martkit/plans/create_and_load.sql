-- Rows inserted into each recreated source table.
SELECT 'customers' AS table_name, count(*) AS record_count FROM customers
UNION ALL SELECT 'retail_orders', count(*) FROM retail_orders
UNION ALL SELECT 'products', count(*) FROM products
