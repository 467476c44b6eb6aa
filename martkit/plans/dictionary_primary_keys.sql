-- Columns of unique primary indexes of tables listed in the dictionary, in key order.
SELECT i.database_name, i.table_name, i.column_name, i.column_position
FROM dict_indices i
WHERE i.unique_flag = 'Y' AND i.index_type = 'P'
  AND EXISTS (SELECT 1 FROM dict_tables t WHERE t.database_name = i.database_name AND t.table_name = i.table_name)
ORDER BY i.database_name, i.table_name, i.column_position
