-- Values of every text column that each lakehouse type could hold, and the narrowest type that holds all.
WITH texts AS (
    SELECT 'customers' AS table_name, column_name, trim(v) AS t
    FROM customers UNPIVOT INCLUDE NULLS (v FOR column_name IN (customer_name, email, phone, address, city, state, zip_code, country, region_code))
    UNION ALL
    SELECT 'retail_orders' AS table_name, column_name, trim(v) AS t
    FROM retail_orders UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_status))
    UNION ALL
    SELECT 'products' AS table_name, column_name, trim(v) AS t
    FROM products UNPIVOT INCLUDE NULLS (v FOR column_name IN (product_name, description))
    UNION ALL
    SELECT 'legacy_order_export' AS table_name, column_name, trim(v) AS t
    FROM legacy_order_export UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, customer_id, order_date, order_status, order_total, created_at, updated_at, export_file))
), candidates AS (
    SELECT * FROM (VALUES (1, 'INT'), (2, 'BIGINT'), (3, 'DECIMAL'), (4, 'DATE'), (5, 'TIMESTAMP'), (6, 'STRING')) c(rank, candidate_type)
), counted AS (
    SELECT table_name, column_name, rank, candidate_type,
           count(*) FILTER (t <> '' AND fits) AS fitting_values, count(*) FILTER (t <> '' AND NOT fits) AS other_values
    FROM (SELECT *, CASE candidate_type
             WHEN 'STRING' THEN TRUE
             WHEN 'DATE' THEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(t AS DATE) IS NOT NULL
             WHEN 'TIMESTAMP' THEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                                   AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL
             WHEN 'DECIMAL' THEN regexp_full_match(t, '-?(0|[1-9][0-9]*)([.][0-9]+)?') AND length(replace(replace(t, '-', ''), '.', '')) <= 38
             WHEN 'BIGINT' THEN regexp_full_match(t, '-?(0|[1-9][0-9]*)') AND TRY_CAST(t AS BIGINT) IS NOT NULL
             WHEN 'INT' THEN regexp_full_match(t, '-?(0|[1-9][0-9]*)') AND TRY_CAST(t AS INTEGER) IS NOT NULL
           END AS fits FROM texts CROSS JOIN candidates)
    GROUP BY ALL
)
SELECT table_name, column_name, candidate_type, fitting_values, other_values,
       rank = min(CASE WHEN other_values = 0 AND (fitting_values > 0 OR candidate_type = 'STRING') THEN rank END)
              OVER (PARTITION BY table_name, column_name) AS proposed
FROM counted
