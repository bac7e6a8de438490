WITH first_bronze AS (FROM bronze_trips), second_bronze AS {bronze_month_overwrite}
SELECT model, status, lag(row_count) OVER (PARTITION BY model ORDER BY run_no) AS rows_before,
    row_count AS rows_after, violations
FROM {two_runs}
QUALIFY run_no = 2
