SELECT vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, total_amount,
    count(*) AS copies,
    count(DISTINCT row(payment_type_id, passenger_count, trip_distance, rate_code_id, fare_amount,
        extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee)) AS versions
FROM {valid_trips} GROUP BY ALL HAVING copies > 1
