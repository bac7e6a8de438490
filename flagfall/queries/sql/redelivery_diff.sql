WITH months AS (
    SELECT year || '-' || month
    FROM (SELECT year, month FROM bronze_trips INTERSECT SELECT year, month FROM refresh_trips)
), compared AS (
    SELECT if(new.trip_key IS NULL, old, new) AS trip,
        CASE WHEN old.trip_key IS NULL THEN 'added' WHEN new.trip_key IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS change_type,
        concat_ws(',',
            if(old.payment_type_id IS DISTINCT FROM new.payment_type_id, 'payment_type_id', NULL),
            if(old.passenger_count IS DISTINCT FROM new.passenger_count, 'passenger_count', NULL),
            if(old.trip_distance IS DISTINCT FROM new.trip_distance, 'trip_distance', NULL),
            if(old.rate_code_id IS DISTINCT FROM new.rate_code_id, 'rate_code_id', NULL),
            if(old.fare_amount IS DISTINCT FROM new.fare_amount, 'fare_amount', NULL),
            if(old.extra IS DISTINCT FROM new.extra, 'extra', NULL),
            if(old.mta_tax IS DISTINCT FROM new.mta_tax, 'mta_tax', NULL),
            if(old.tip_amount IS DISTINCT FROM new.tip_amount, 'tip_amount', NULL),
            if(old.tolls_amount IS DISTINCT FROM new.tolls_amount, 'tolls_amount', NULL),
            if(old.improvement_surcharge IS DISTINCT FROM new.improvement_surcharge,
                'improvement_surcharge', NULL),
            if(old.congestion_surcharge IS DISTINCT FROM new.congestion_surcharge,
                'congestion_surcharge', NULL),
            if(old.airport_fee IS DISTINCT FROM new.airport_fee, 'airport_fee', NULL)
        ) AS differing
    FROM {fct_trips} AS old FULL JOIN {delivered_trips} AS new ON old.trip_key = new.trip_key
)
SELECT trip.vendor_id, trip.pickup_at, trip.dropoff_at, trip.pickup_location_id,
    trip.dropoff_location_id, trip.total_amount, change_type,
    if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE differing <> '' AND strftime(trip.pickup_at, '%Y-%m') IN (FROM months)
