WITH files AS (
    SELECT split_part(object_path, '/', 1) AS bucket_name,
        object_path[instr(object_path, '/') + 1:] AS object_key, true AS is_held
    FROM bucket_objects WHERE size_bytes > 0
    UNION ALL
    SELECT bucket_name, 'landing/' || file_name, false
    FROM source_listing WHERE http_status = 200 AND content_length IS NOT NULL
), months AS (
    SELECT *, try_cast(object_key[25:31] || '-01' AS date) AS month FROM files
    WHERE regexp_full_match(object_key,
        'landing/yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
)
SELECT bucket_name, min(month) FILTER (is_held) AS first_month,
    max(month) FILTER (is_held) AS last_month, count(*) FILTER (is_held) AS months_held,
    date_diff('month', first_month, last_month) + 1 - months_held AS months_missing,
    date_diff('month', last_month, max(month))::int AS months_behind
FROM months GROUP BY bucket_name
