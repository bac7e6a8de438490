WITH stored AS {fct_trips}
SELECT vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, total_amount,
    CASE WHEN pickup_at = (SELECT max(pickup_at) FROM stored) THEN 'at_mark'
        WHEN date_trunc('month', pickup_at) IN (SELECT date_trunc('month', pickup_at) FROM stored)
            THEN 'late'
        ELSE 'month_not_loaded' END AS reason
FROM {delivered_trips} ANTI JOIN {fct_trips_incremental} USING (trip_key)
