-- The statement that creates each base table of the dictionary with its lakehouse types.
WITH mapped AS (
    SELECT database_name, table_name, column_name, column_type, column_id, nullable,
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
), listed AS (
    SELECT database_name, table_name, count(*) = count(DISTINCT lower(column_name)) AS fits,
           string_agg('`' || replace(column_name, '`', '``') || '` ' || coalesce(target_type, 'STRING')
                      || CASE WHEN nullable = 'N' THEN ' NOT NULL' ELSE '' END, ', ' ORDER BY column_id, column_name) AS columns
    FROM mapped GROUP BY 1, 2
)
SELECT t.database_name, t.table_name,
       CASE WHEN fits THEN 'CREATE TABLE `' || replace(t.database_name, '`', '``') || '`.`' || replace(t.table_name, '`', '``')
                           || '` (' || columns || ')' END AS ddl
FROM dict_tables t LEFT JOIN listed USING (database_name, table_name)
WHERE table_kind = 'T'
