-- Orders that a load of the rows changed since 2024-12-31 changes, by the month they enter, stay in or leave.
WITH best AS (
    SELECT * FROM retail_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_total DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), earlier AS (
    SELECT * FROM retail_orders
    WHERE updated_at IS NULL OR updated_at < TIMESTAMP '2024-12-31 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_total DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), both_sides AS (
    SELECT b.order_id, date_trunc('month', b.order_date) AS now_in, date_trunc('month', e.order_date) AS was_in,
           e.order_id IS NOT NULL AS existed, b IS DISTINCT FROM e AS changed
    FROM best b LEFT JOIN earlier e USING (order_id)
), changes AS (
    SELECT now_in AS m, CASE WHEN NOT existed THEN 'inserted' WHEN now_in IS NOT DISTINCT FROM was_in THEN 'updated'
                             ELSE 'moved_in' END AS kind
    FROM both_sides WHERE changed
    UNION ALL
    SELECT was_in, 'moved_out' FROM both_sides WHERE changed AND existed AND now_in IS DISTINCT FROM was_in
), counted AS (
    SELECT m, count(*) FILTER (kind = 'inserted') AS inserted, count(*) FILTER (kind = 'updated') AS updated,
           count(*) FILTER (kind = 'moved_in') AS moved_in, count(*) FILTER (kind = 'moved_out') AS moved_out
    FROM changes GROUP BY m
)
SELECT CAST(year(m) AS INTEGER) AS order_year, CAST(month(m) AS INTEGER) AS order_month,
       inserted, updated, moved_in, moved_out,
       (SELECT count(*) FROM both_sides WHERE now_in IS NOT DISTINCT FROM m) AS rows_after
FROM counted
