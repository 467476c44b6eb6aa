-- Rows written per lookup.
SELECT 'region_codes' AS table_name, count(*) AS record_count FROM region_codes
UNION ALL
SELECT 'product_categories', count(*) FROM product_categories
