SELECT trip.vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, total_amount,
    vendor_name, payment_type_name, rate_code_name, origin.borough AS pickup_borough,
    origin.zone AS pickup_zone, destination.borough AS dropoff_borough,
    destination.zone AS dropoff_zone, day_name, is_weekend, trip_distance, fare_amount, tip_amount
FROM {fct_trips} AS trip
LEFT JOIN meter_vendors USING (vendor_id)
LEFT JOIN payment_types USING (payment_type_id)
LEFT JOIN rate_codes USING (rate_code_id)
LEFT JOIN taxi_zones AS origin ON origin.locationid = pickup_location_id
LEFT JOIN taxi_zones AS destination ON destination.locationid = dropoff_location_id
LEFT JOIN {dim_date} ON date_key = pickup_date
