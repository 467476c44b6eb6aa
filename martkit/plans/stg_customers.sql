-- Staged customers: every source row unchanged, tagged with the environment.
SELECT *, 'lakehouse' AS data_source FROM customers
