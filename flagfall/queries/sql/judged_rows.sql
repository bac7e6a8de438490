-- Every raw row under its staging names, with its partition and the rules that it fails.
SELECT *, list_filter([
    if(pickup_at < dropoff_at, NULL, 'time_order'),
    if(date_sub('second', pickup_at, dropoff_at) <= 21600, NULL, 'max_duration'),
    if(trip_distance > 0 AND NOT isnan(trip_distance), NULL, 'positive_distance'),
    if(trip_distance <= 100, NULL, 'max_distance'),
    if(fare_amount >= 0 AND NOT isnan(fare_amount), NULL, 'fare'),
    if(total_amount >= 0 AND NOT isnan(total_amount), NULL, 'total'),
    if(coalesce(passenger_count, 1) BETWEEN 1 AND 8, NULL, 'passengers'),
    if(pickup_location_id BETWEEN 1 AND 265, NULL, 'pickup_zone'),
    if(dropoff_location_id BETWEEN 1 AND 265, NULL, 'dropoff_zone'),
    if(year(pickup_at) = partition_year, NULL, 'period_year'),
    if(month(pickup_at) = partition_month, NULL, 'period_month')
], lambda rule: rule IS NOT NULL) AS failed
FROM (
    SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id, pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id, payment_type AS payment_type_id, store_and_fwd_flag,
        passenger_count,
        if(regexp_full_match(year, '[0-9]{4}'), try_cast(year AS int), NULL) AS partition_year,
        if(regexp_full_match(month, '[0-9]{2}'), try_cast(month AS int), NULL) AS partition_month,
        tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
        COLUMNS('^(trip_distance|(fare|tip|tolls)_amount|extra|mta_tax|.*_surcharge|airport_fee)$'),
        total_amount, year, month
    FROM bronze_trips
)
