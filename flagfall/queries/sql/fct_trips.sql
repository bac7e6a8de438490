-- The key equals Spark's for totals that both print alike: zero, and from 0.001 to below 10^7.
SELECT md5(concat(vendor_id, '|', epoch_us(pickup_at), '|',
        epoch_us(dropoff_at) - epoch_us(pickup_at), '|', pickup_location_id, '|',
        dropoff_location_id, '|', replace(abs(total_amount)::varchar, 'inf', 'Infinity')))
        AS trip_key,
    pickup_at::date AS pickup_date,
    * EXCLUDE (store_and_fwd_flag, partition_year, partition_month),
    hour(pickup_at)::int AS pickup_hour, isodow(pickup_at)::int AS pickup_dow,
    date_sub('minute', pickup_at, dropoff_at) AS trip_duration_min
FROM {valid_trips}
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id,
        total_amount
    ORDER BY payment_type_id, passenger_count, trip_distance, rate_code_id, fare_amount, extra,
        mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
) = 1
