SELECT year, month, count(*) AS row_count, min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup, (SELECT count(*) FROM bronze_trips) AS table_rows
FROM bronze_trips GROUP BY year, month
