-- Product dimension without the category lookup: category and department are 'N/A'.
SELECT product_id, product_name, description, price, category_id, created_at, updated_at,
       'N/A' AS category_name, 'N/A' AS department,
       CASE WHEN price > 100 THEN 'Premium' WHEN price > 50 THEN 'Standard' ELSE 'Basic' END AS price_tier,
       :run_ts AS loaded_at
FROM products
