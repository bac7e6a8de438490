-- Values pass through text, which keeps both large integers and doubles exact.
WITH cells AS (
    UNPIVOT (
        SELECT year, month, coalesce((COLUMNS(* EXCLUDE (year, month, store_and_fwd_flag,
            tpep_pickup_datetime, tpep_dropoff_datetime)))::varchar, 'nan') AS '\0'
        FROM bronze_trips
    ) ON COLUMNS(* EXCLUDE (year, month)) INTO NAME column_name VALUE text
)
SELECT year, month, column_name, count(*) AS row_count, count(*) - count(number) AS missing_count,
    count(*) FILTER (number < 0) AS negative_count, count(*) FILTER (number = 0) AS zero_count,
    count(DISTINCT if(number = 0, '0', text)) FILTER (number IS NOT NULL) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, if(isfinite(text::double), text::double, NULL) AS number FROM cells)
GROUP BY ALL
