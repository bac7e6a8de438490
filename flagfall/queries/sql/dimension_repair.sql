WITH fact AS (FROM {fct_trips_incremental}),
used AS (
    SELECT dimension, code, count(*) AS trips, min(pickup_at) AS first_pickup
    FROM (
        SELECT 'dim_vendor' AS dimension, vendor_id::bigint AS code, pickup_at, trip_key FROM fact
        UNION SELECT 'dim_payment_type', payment_type_id, pickup_at, trip_key FROM fact
        UNION SELECT 'dim_rate_code', rate_code_id, pickup_at, trip_key FROM fact
        UNION SELECT 'dim_zone', pickup_location_id, pickup_at, trip_key FROM fact
        UNION SELECT 'dim_zone', dropoff_location_id, pickup_at, trip_key FROM fact
    )
    WHERE code IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT 'dim_zone' AS dimension, locationid AS code, zone AS label FROM taxi_zones
    UNION ALL SELECT 'dim_vendor', * FROM meter_vendors
    UNION ALL SELECT 'dim_payment_type', * FROM payment_types
    UNION ALL SELECT 'dim_rate_code', * FROM rate_codes
)
SELECT dimension, code, label, listed.code IS NULL AS inferred, coalesce(trips, 0) AS trips,
    first_pickup
FROM listed FULL JOIN used USING (dimension, code)
