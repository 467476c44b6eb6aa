-- Column details of every dictionary table, in column order.
SELECT database_name, table_name, column_name, column_type, column_length, decimal_total_digits,
       decimal_fractional_digits, column_id, nullable
FROM dict_columns ORDER BY database_name, table_name, column_id
