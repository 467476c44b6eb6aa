-- Converted export lines without a failed value, each file line kept once.
WITH converted AS (
    SELECT
        CASE WHEN trim(order_id) = '' THEN NULL WHEN regexp_full_match(trim(order_id), '-?[0-9]+')
             THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id,
        CASE WHEN trim(customer_id) = '' THEN NULL WHEN regexp_full_match(trim(customer_id), '-?[0-9]+')
             THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
        CASE WHEN trim(order_date) = '' THEN NULL WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(order_date) AS DATE) END AS order_date,
        CASE WHEN trim(order_status) = '' THEN NULL ELSE rtrim(order_status) END AS order_status,
        CASE WHEN trim(order_total) = '' THEN NULL WHEN regexp_full_match(trim(order_total), '-?[0-9]+([.][0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(regexp_extract(trim(order_total), '^-?[0-9]+([.][0-9]{0,3})?', 0) AS DECIMAL(38, 3)), 2) AS DECIMAL(10, 2)) END AS order_total,
        CASE WHEN trim(created_at) = '' THEN NULL
             WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
             THEN TRY_CAST(trim(created_at) AS TIMESTAMP) END AS created_at,
        CASE WHEN trim(updated_at) = '' THEN NULL
             WHEN regexp_full_match(trim(updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
             THEN TRY_CAST(trim(updated_at) AS TIMESTAMP) END AS updated_at,
        export_file, line_number,
        order_id AS raw_order_id, customer_id AS raw_customer_id, order_date AS raw_order_date,
        order_status AS raw_order_status, order_total AS raw_order_total,
        created_at AS raw_created_at, updated_at AS raw_updated_at
    FROM legacy_order_export
), flagged AS (
    SELECT *,
        (trim(raw_order_id) <> '' AND order_id IS NULL) AS f_order_id,
        (trim(raw_customer_id) <> '' AND customer_id IS NULL) AS f_customer_id,
        (trim(raw_order_date) <> '' AND order_date IS NULL) AS f_order_date,
        (trim(raw_order_status) <> '' AND order_status IS NULL) AS f_order_status,
        (trim(raw_order_total) <> '' AND order_total IS NULL) AS f_order_total,
        (trim(raw_created_at) <> '' AND created_at IS NULL) AS f_created_at,
        (trim(raw_updated_at) <> '' AND updated_at IS NULL) AS f_updated_at
    FROM converted
), good AS (
    SELECT order_id, customer_id, order_date, order_status, order_total, created_at, updated_at, export_file, line_number, row_number() OVER (PARTITION BY export_file, line_number) AS copy
    FROM flagged WHERE NOT (coalesce(f_order_id, false) OR coalesce(f_customer_id, false) OR coalesce(f_order_date, false) OR coalesce(f_order_status, false) OR coalesce(f_order_total, false) OR coalesce(f_created_at, false) OR coalesce(f_updated_at, false))
)
SELECT order_id, customer_id, order_date, order_status, order_total, created_at, updated_at, export_file, line_number FROM good WHERE copy = 1
