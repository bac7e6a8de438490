WITH fact AS {fct_trips_merge}
SELECT trip[1] AS vendor_id, trip[2] AS pickup_at, trip[3] AS dropoff_at,
    trip[4] AS pickup_location_id, trip[5] AS dropoff_location_id, trip[6] AS total_amount,
    column_name, missing_value
FROM {orphaned_keys}
