-- Rows whose required column is null, with the row's first column as key.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS row_key FROM customers WHERE customer_id IS NULL
UNION ALL SELECT 'customers', 'email', customer_id FROM customers WHERE email IS NULL
UNION ALL SELECT 'retail_orders', 'order_id', order_id FROM retail_orders WHERE order_id IS NULL
UNION ALL SELECT 'retail_orders', 'customer_id', order_id FROM retail_orders WHERE customer_id IS NULL
UNION ALL SELECT 'retail_orders', 'order_date', order_id FROM retail_orders WHERE order_date IS NULL
UNION ALL SELECT 'retail_orders', 'order_total', order_id FROM retail_orders WHERE order_total IS NULL
UNION ALL SELECT 'products', 'product_id', product_id FROM products WHERE product_id IS NULL
UNION ALL SELECT 'products', 'product_name', product_id FROM products WHERE product_name IS NULL
UNION ALL SELECT 'products', 'price', product_id FROM products WHERE price IS NULL
