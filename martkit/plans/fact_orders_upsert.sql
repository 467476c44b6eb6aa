-- Per order_id, the fact row of its latest version (later updated_at first, then created_at,
-- order_status, order_total, order_date and customer_id; nulls lowest).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_total DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM retail_orders
)
SELECT order_id, customer_id, order_date, order_status, order_total, created_at, updated_at,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(day(order_date) AS INTEGER) AS order_day,
       CAST(CASE WHEN order_status = 'cancelled' THEN 0 ELSE order_total END AS DECIMAL(10, 2)) AS valid_order_total,
       :run_ts AS loaded_at
FROM ranked
WHERE rn = 1
