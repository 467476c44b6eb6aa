-- Order rows failing at least one validation rule, with the sorted rule codes.
WITH flagged AS (
    SELECT o.order_id, o.customer_id,
           list_filter([
               CASE WHEN o.order_status IS NOT NULL AND o.order_status NOT IN
                         ('pending', 'processing', 'shipped', 'delivered', 'cancelled') THEN 'bad_status' END,
               CASE WHEN count(*) OVER (PARTITION BY o.order_id) > 1 THEN 'duplicate_id' END,
               CASE WHEN o.order_status IS NOT NULL AND o.order_status <> 'cancelled'
                         AND o.order_total IS NOT NULL AND o.order_total <= 0 THEN 'non_positive_total' END,
               CASE WHEN o.order_date IS NULL THEN 'null_date' END,
               CASE WHEN o.order_total IS NULL THEN 'null_total' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) THEN 'orphan' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM retail_orders o
)
SELECT order_id, customer_id, list_sort(reasons) AS reasons
FROM flagged
WHERE len(reasons) > 0
