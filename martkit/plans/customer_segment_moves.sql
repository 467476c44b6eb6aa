-- Every customer at every month's end since their first order, beside the month before.
WITH dated AS (
    SELECT customer_id, date_trunc('month', order_date) AS month, coalesce(order_total, 0) AS total
    FROM retail_orders WHERE order_date IS NOT NULL
), months AS (
    SELECT unnest(generate_series((SELECT min(month) FROM dated)::TIMESTAMP, (SELECT max(month) FROM dated)::TIMESTAMP, INTERVAL 1 MONTH)) AS month
), monthly AS (
    SELECT customer_id, month, sum(total) AS total FROM dated GROUP BY 1, 2
), at_end AS (
    SELECT c.customer_id, m.month,
           sum(coalesce(d.total, 0)) OVER (PARTITION BY c.customer_id ORDER BY m.month) AS value
    FROM (SELECT customer_id, min(month) AS first_month FROM dated GROUP BY 1) c
    JOIN months m ON m.month >= c.first_month
    LEFT JOIN monthly d ON d.customer_id = c.customer_id AND d.month = m.month
), segments AS (
    SELECT customer_id, month, CASE WHEN value > 1000 THEN 'High Value' WHEN value >= 500 THEN 'Medium Value'
                                    WHEN value > 0 THEN 'Low Value' ELSE 'No Orders' END AS to_segment
    FROM at_end
), moves AS (
    SELECT month, coalesce(lag(to_segment) OVER (PARTITION BY customer_id ORDER BY month), 'No Orders') AS from_segment, to_segment
    FROM segments
)
SELECT CAST(month AS DATE) AS month, from_segment, to_segment, count(*) AS customers
FROM moves GROUP BY ALL
