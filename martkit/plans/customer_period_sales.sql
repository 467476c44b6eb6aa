-- Per customer, year and month of order date, over every order row.
SELECT customer_id,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS order_count,
       CAST(sum(order_total) AS DECIMAL(20, 2)) AS total_sales,
       CAST(sum(order_total) AS DOUBLE) / nullif(count(order_total), 0) AS avg_order_value,
       min(order_date) AS first_order_in_period,
       max(order_date) AS last_order_in_period
FROM retail_orders
GROUP BY 1, 2, 3
