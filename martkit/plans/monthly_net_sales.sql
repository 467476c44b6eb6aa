-- Per month: all order rows and their sum; orders and valid totals counting each order's latest version.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_total DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM retail_orders
)
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS reported_orders,
       CAST(coalesce(sum(order_total), 0) AS DECIMAL(20, 2)) AS reported_sales,
       count(*) FILTER (WHERE rn = 1 AND order_status IS DISTINCT FROM 'cancelled') AS net_orders,
       CAST(coalesce(sum(order_total) FILTER (WHERE rn = 1 AND order_status IS DISTINCT FROM 'cancelled'), 0)
            AS DECIMAL(20, 2)) AS net_sales
FROM ranked
GROUP BY 1, 2
