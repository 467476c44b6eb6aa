-- Product dimension: category, department and price tier.
SELECT p.product_id, p.product_name, p.description, p.price, p.category_id,
       coalesce(c.category_name, 'Unknown') AS category_name,
       coalesce(c.department, 'Unknown') AS department,
       CASE WHEN p.price > 100 THEN 'Premium' WHEN p.price > 50 THEN 'Standard' ELSE 'Basic' END AS price_tier,
       p.created_at, p.updated_at,
       :run_ts AS loaded_at
FROM products p
LEFT JOIN product_categories c ON p.category_id = c.category_id
