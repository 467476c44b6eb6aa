-- The count report as read back from its CSV export.
WITH metrics AS (
    SELECT c.customer_id
    FROM customers c
    LEFT JOIN retail_orders o ON c.customer_id = o.customer_id
    GROUP BY c.customer_id, c.customer_name, c.email, c.region_code
), counts AS (
    SELECT 'source.customers' AS table_name, count(*) AS record_count FROM customers
    UNION ALL SELECT 'source.retail_orders', count(*) FROM retail_orders
    UNION ALL SELECT 'source.products', count(*) FROM products
    UNION ALL SELECT 'dim_customers', count(*) FROM customers c JOIN metrics m ON c.customer_id = m.customer_id
    UNION ALL SELECT 'fact_orders', count(*) FROM retail_orders
    UNION ALL SELECT 'dim_products', count(*) FROM products
)
SELECT table_name, record_count, 'lakehouse' AS environment FROM counts ORDER BY table_name
