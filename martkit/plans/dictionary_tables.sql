-- Base tables (kind exactly 'T') of every database, sorted.
SELECT database_name, table_name FROM dict_tables WHERE table_kind = 'T' ORDER BY database_name, table_name
