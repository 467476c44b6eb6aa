-- Staged customers whose email is present and not, as a whole, of the checked shape.
SELECT customer_id, email
FROM customers
WHERE email IS NOT NULL
  AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
