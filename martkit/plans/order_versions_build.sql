-- Every dated state of an order and the time until the next one.
WITH states AS (
    SELECT * FROM retail_orders WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, updated_at
        ORDER BY created_at DESC NULLS LAST, order_status DESC NULLS LAST, order_total DESC NULLS LAST,
                 order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
)
SELECT order_id, customer_id, order_date, order_status, order_total, created_at, updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
FROM states
