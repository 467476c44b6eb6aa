-- Raw codes (null included) equal to no lookup key, with their row counts.
SELECT 'customers.region_code' AS source, region_code AS raw_value, count(*) AS rows
FROM customers
WHERE region_code IS NULL OR region_code NOT IN (SELECT region_code FROM region_codes)
GROUP BY region_code
UNION ALL
SELECT 'products.category_id', CAST(category_id AS VARCHAR), count(*)
FROM products
WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM product_categories)
GROUP BY category_id
