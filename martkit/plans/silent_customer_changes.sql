-- Per extract after the first: customers compared with the previous extract, and those whose
-- tracked columns changed without a later updated_at.
WITH seq AS (
    SELECT extract_ts, dense_rank() OVER (ORDER BY extract_ts) AS seq
    FROM (SELECT DISTINCT extract_ts FROM customer_extracts)
), rows AS (
    SELECT DISTINCT * FROM customer_extracts
), single AS (
    SELECT r.*, s.seq FROM rows r JOIN seq s USING (extract_ts)
    WHERE (SELECT count(*) FROM rows r2 WHERE r2.extract_ts = r.extract_ts AND r2.customer_id = r.customer_id) = 1
), paired AS (
    SELECT c.extract_ts,
           NOT (c.customer_name IS NOT DISTINCT FROM p.customer_name AND c.email IS NOT DISTINCT FROM p.email
                AND c.phone IS NOT DISTINCT FROM p.phone AND c.address IS NOT DISTINCT FROM p.address
                AND c.city IS NOT DISTINCT FROM p.city AND c.state IS NOT DISTINCT FROM p.state
                AND c.zip_code IS NOT DISTINCT FROM p.zip_code AND c.country IS NOT DISTINCT FROM p.country
                AND c.region_code IS NOT DISTINCT FROM p.region_code AND c.created_at IS NOT DISTINCT FROM p.created_at) AS changed,
           coalesce(c.updated_at > p.updated_at, false) AS later
    FROM single c JOIN single p ON c.customer_id = p.customer_id AND p.seq = c.seq - 1
)
SELECT s.extract_ts, count(p.extract_ts) AS compared_customers,
       count(*) FILTER (WHERE p.changed AND NOT p.later) AS silent_changes
FROM seq s LEFT JOIN paired p ON p.extract_ts = s.extract_ts
WHERE s.seq > 1
GROUP BY s.extract_ts
