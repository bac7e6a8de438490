SELECT table_name, payment_code, count(*) AS row_count
FROM (
    SELECT 'payment_types' AS table_name, payment_type_id AS payment_code FROM payment_types
    UNION ALL SELECT 'bronze_trips', payment_type FROM bronze_trips
    UNION ALL SELECT 'refresh_trips', payment_type FROM refresh_trips
)
WHERE payment_code NOT BETWEEN 0 AND 6 GROUP BY ALL
