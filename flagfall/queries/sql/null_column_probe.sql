SELECT upload_id, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
    bool_and(is_null) AS all_null
FROM (
    UNPIVOT (SELECT upload_id, COLUMNS(* EXCLUDE upload_id) IS NULL AS '\0' FROM landing_trips)
    ON COLUMNS(* EXCLUDE upload_id) INTO NAME column_name VALUE is_null
)
GROUP BY ALL
