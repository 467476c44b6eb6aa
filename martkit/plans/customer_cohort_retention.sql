-- Per month of first orders and month since then: distinct customers, their orders and sales.
WITH firsts AS (
    SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month
    FROM retail_orders WHERE order_date IS NOT NULL GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort_month, date_trunc('month', order_date)) AS INTEGER) AS months_since_first,
       any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(20, 2)) AS sales,
       count(DISTINCT customer_id) / CAST(any_value(cohort_size) AS DOUBLE) AS retention
FROM retail_orders JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
