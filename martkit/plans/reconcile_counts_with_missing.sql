-- Legacy against lakehouse counts for every table counted on either side; one-sided tables fail.
WITH latest AS (
    SELECT environment, table_name, arg_max(record_count, (counted_at, record_count)) AS record_count
    FROM env_row_counts
    GROUP BY environment, table_name
), s AS (SELECT table_name, record_count FROM latest WHERE environment = 'legacy'
), t AS (SELECT table_name, record_count FROM latest WHERE environment = 'lakehouse'
), j AS (
    SELECT coalesce(s.table_name, t.table_name) AS table_name, s.record_count AS record_count_source, t.record_count AS record_count_target
    FROM s FULL JOIN t ON s.table_name = t.table_name
), scored AS (
    SELECT *, record_count_target - record_count_source AS count_diff,
           CASE WHEN record_count_source = 0 AND record_count_target = 0 THEN 0.0
                WHEN record_count_source = 0 THEN NULL
                ELSE round_even(CAST(record_count_target - record_count_source AS DOUBLE)
                                / record_count_source * 100 * 100, 0) / 100 END AS diff_percentage
    FROM j
)
SELECT table_name, record_count_source, record_count_target, count_diff, diff_percentage,
       CASE WHEN abs(diff_percentage) < 1 THEN 'PASS' ELSE 'FAIL' END AS status
FROM scored
