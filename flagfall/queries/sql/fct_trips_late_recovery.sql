WITH late AS (
    SELECT * REPLACE (strftime(tpep_pickup_datetime, '%Y') AS year,
            strftime(tpep_pickup_datetime, '%m') AS month),
        date_diff('month', tpep_pickup_datetime, try_strptime(year || '/' || month, '%Y/%m'))
            AS months_late
    FROM bronze_trips
    WHERE regexp_full_match(year || '/' || month, '[0-9]{4}/[0-9]{2}') AND months_late > 0
),
valid AS (
    FROM late
    WHERE trip_distance > 0 AND trip_distance <= 100 AND fare_amount >= 0 AND NOT isnan(fare_amount)
        AND coalesce(passenger_count BETWEEN 1 AND 8, TRUE)
),
added AS (
    FROM (WITH bronze_trips AS (SELECT * EXCLUDE (months_late) FROM late) FROM {fct_trips})
    ANTI JOIN {fct_trips} USING (trip_key)
)
SELECT added.*, min(months_late) AS months_late, min(months_late) > 12 AS suspected_wrong_clock
FROM added
JOIN valid ON vendor_id IS NOT DISTINCT FROM vendorid AND added.total_amount = valid.total_amount
    AND pickup_at = tpep_pickup_datetime AND dropoff_at = tpep_dropoff_datetime
    AND pickup_location_id = pulocationid AND dropoff_location_id = dolocationid
GROUP BY ALL
