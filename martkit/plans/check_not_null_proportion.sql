-- Customer columns whose share of non-null values is below 0.95.
WITH shares AS (
    SELECT 'customer_id' AS column_name, count(customer_id) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'customer_name' AS column_name, count(customer_name) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'email' AS column_name, count(email) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'phone' AS column_name, count(phone) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'address' AS column_name, count(address) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'city' AS column_name, count(city) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'state' AS column_name, count(state) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'zip_code' AS column_name, count(zip_code) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'country' AS column_name, count(country) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'region_code' AS column_name, count(region_code) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'created_at' AS column_name, count(created_at) AS filled, count(*) AS total FROM customers
    UNION ALL SELECT 'updated_at' AS column_name, count(updated_at) AS filled, count(*) AS total FROM customers
)
SELECT column_name, CAST(filled AS DOUBLE) / total AS not_null_proportion
FROM shares
WHERE total > 0 AND CAST(filled AS DOUBLE) / total < 0.95
