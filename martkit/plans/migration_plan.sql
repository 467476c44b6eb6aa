-- Per base table: column counts and primary key.
WITH mapped AS (
    SELECT database_name, table_name, column_name, column_type,
        CASE WHEN column_type IS NULL THEN NULL
             WHEN base IN ('DECIMAL', 'NUMERIC', 'NUMBER') THEN
                 CASE WHEN p_arg IS NOT NULL AND (NOT has_scale OR s_arg IS NOT NULL)
                          THEN 'DECIMAL(' || p_arg || ',' || coalesce(s_arg, 0) || ')'
                      WHEN decimal_total_digits IS NOT NULL AND decimal_fractional_digits IS NOT NULL
                          THEN 'DECIMAL(' || decimal_total_digits || ',' || decimal_fractional_digits || ')'
                      ELSE 'DECIMAL(38,18)' END
             WHEN base IN ('VARCHAR', 'CHAR', 'CHARACTER', 'CLOB', 'LONG VARCHAR', 'TIME', 'TIME WITH TIME ZONE', 'INTERVAL DAY TO SECOND', 'INTERVAL YEAR TO MONTH', 'XML', 'JSON') THEN 'STRING'
             WHEN base IN ('INTEGER', 'INT', 'SMALLINT', 'BYTEINT') THEN 'INT'
             WHEN base IN ('BIGINT') THEN 'BIGINT'
             WHEN base IN ('FLOAT', 'REAL', 'DOUBLE PRECISION') THEN 'DOUBLE'
             WHEN base IN ('DATE') THEN 'DATE'
             WHEN base IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'TIMESTAMP'
             WHEN base IN ('BLOB', 'BYTE', 'VARBYTE') THEN 'BINARY'
             WHEN base IN ('BOOLEAN') THEN 'BOOLEAN'
             ELSE 'STRING' END AS target_type,
        CASE WHEN column_type IS NULL THEN NULL ELSE base NOT IN ('VARCHAR', 'CHAR', 'CHARACTER', 'CLOB', 'LONG VARCHAR', 'TIME', 'TIME WITH TIME ZONE', 'INTERVAL DAY TO SECOND', 'INTERVAL YEAR TO MONTH', 'XML', 'JSON', 'INTEGER', 'INT', 'SMALLINT', 'BYTEINT', 'BIGINT', 'FLOAT', 'REAL', 'DOUBLE PRECISION', 'DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'BLOB', 'BYTE', 'VARBYTE', 'BOOLEAN', 'DECIMAL', 'NUMERIC', 'NUMBER') END AS is_fallback,
        base IN ('CHAR', 'CHARACTER') AS fixed_char
    FROM (
        SELECT *, TRY_CAST(trim(split_part(args, ',', 1)) AS INTEGER) AS p_arg,
               args LIKE '%,%' AS has_scale,
               TRY_CAST(trim(split_part(args, ',', 2)) AS INTEGER) AS s_arg
        FROM (
            SELECT *, trim(regexp_replace(upper(trim(column_type)), '\([^()]*\)\s*$', '')) AS base,
                   regexp_extract(upper(trim(column_type)), '\(([^()]*)\)\s*$', 1) AS args
            FROM dict_columns
        )
    )
), pk AS (
    SELECT i.database_name, i.table_name,
           string_agg(i.column_name, ',' ORDER BY i.column_position) AS primary_key
    FROM dict_indices i
    WHERE i.unique_flag = 'Y' AND i.index_type = 'P'
      AND EXISTS (SELECT 1 FROM dict_tables t WHERE t.database_name = i.database_name AND t.table_name = i.table_name)
    GROUP BY 1, 2
), counts AS (
    SELECT m.database_name, m.table_name, count(*) AS column_count,
           count(*) FILTER (WHERE m.is_fallback) AS fallback_columns,
           count(*) FILTER (WHERE m.column_type IS NULL) AS untyped_columns,
           count(*) FILTER (WHERE c.nullable = 'N') AS not_null_columns
    FROM mapped m
    JOIN dict_columns c USING (database_name, table_name, column_name)
    GROUP BY 1, 2
)
SELECT t.database_name, t.table_name,
       CAST(coalesce(c.column_count, 0) AS BIGINT) AS column_count,
       CAST(coalesce(c.fallback_columns, 0) AS BIGINT) AS fallback_columns,
       CAST(coalesce(c.untyped_columns, 0) AS BIGINT) AS untyped_columns,
       CAST(coalesce(c.not_null_columns, 0) AS BIGINT) AS not_null_columns,
       pk.primary_key
FROM dict_tables t
LEFT JOIN counts c ON c.database_name = t.database_name AND c.table_name = t.table_name
LEFT JOIN pk ON pk.database_name = t.database_name AND pk.table_name = t.table_name
WHERE t.table_kind = 'T'
