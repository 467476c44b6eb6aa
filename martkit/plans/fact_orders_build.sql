-- Order fact: every order row with date parts and the total that counts for revenue.
SELECT order_id, customer_id, order_date, order_status, order_total, created_at, updated_at,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(day(order_date) AS INTEGER) AS order_day,
       CAST(CASE WHEN order_status = 'cancelled' THEN 0 ELSE order_total END AS DECIMAL(10, 2)) AS valid_order_total,
       :run_ts AS loaded_at
FROM retail_orders
