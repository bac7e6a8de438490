-- A new trip has the lowest fee among the delivered rows that equal it in every other column.
WITH fees AS (
    SELECT row(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
            total_amount, payment_type, passenger_count, trip_distance, ratecodeid, fare_amount,
            extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
            airport_fee) AS content,
        min(core_area_fee) AS core_area_fee
    FROM refresh_trips
    WHERE year || '-' || month = strftime(tpep_pickup_datetime, '%Y-%m')
        AND tpep_pickup_datetime > (SELECT max(pickup_at) FROM {valid_trips})
    GROUP BY ALL
)
SELECT trip.*, core_area_fee
FROM {fct_trips_incremental} AS trip
LEFT JOIN fees ON content IS NOT DISTINCT FROM row(vendor_id, pickup_at, dropoff_at,
    pickup_location_id, dropoff_location_id, total_amount, payment_type_id, passenger_count,
    trip_distance, rate_code_id, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, congestion_surcharge, airport_fee)
