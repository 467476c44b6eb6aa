-- Per year and month of order date: orders created more than 7 days after their order date.
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS orders,
       count(*) FILTER (WHERE date_diff('day', order_date, CAST(created_at AS DATE)) > 7) AS late_orders,
       CAST(count(*) FILTER (WHERE date_diff('day', order_date, CAST(created_at AS DATE)) > 7) AS DOUBLE) / count(*) AS late_share,
       CAST(max(date_diff('day', order_date, CAST(created_at AS DATE))) AS INTEGER) AS max_lag_days
FROM retail_orders
GROUP BY 1, 2
