-- Mapped column types of tables listed in both the legacy and the lake database.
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
), common AS (
    SELECT DISTINCT a.table_name FROM dict_tables a JOIN dict_tables b ON a.table_name = b.table_name
    WHERE a.database_name = 'retail_legacy' AND b.database_name = 'retail_lake'
), l AS (
    SELECT table_name, column_name, target_type FROM mapped
    WHERE database_name = 'retail_legacy' AND table_name IN (SELECT table_name FROM common)
), k AS (
    SELECT table_name, column_name, target_type FROM mapped
    WHERE database_name = 'retail_lake' AND table_name IN (SELECT table_name FROM common)
)
SELECT coalesce(l.table_name, k.table_name) AS table_name,
       coalesce(l.column_name, k.column_name) AS column_name,
       l.target_type AS legacy_type, k.target_type AS lake_type,
       CASE WHEN k.table_name IS NULL THEN 'missing_in_lake'
            WHEN l.table_name IS NULL THEN 'missing_in_legacy'
            WHEN l.target_type = k.target_type THEN 'match'
            ELSE 'type_differs' END AS status
FROM l FULL JOIN k ON l.table_name = k.table_name AND l.column_name = k.column_name
