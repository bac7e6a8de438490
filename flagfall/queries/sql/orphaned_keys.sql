-- The values in the table `fact` that their dimensions lack.
UNPIVOT (
    SELECT row(vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id,
            total_amount) AS trip,
        if(year(pickup_date) BETWEEN 2023 AND 2026, NULL, pickup_date::varchar) AS pickup_date,
        if(vendor_id IN (SELECT vendor_id FROM meter_vendors), NULL, vendor_id::varchar)
            AS vendor_id,
        if(payment_type_id IN (SELECT payment_type_id FROM payment_types), NULL,
            payment_type_id::varchar) AS payment_type_id,
        if(rate_code_id IN (SELECT rate_code_id FROM rate_codes), NULL, rate_code_id::varchar)
            AS rate_code_id,
        if(pickup_location_id IN (SELECT locationid FROM taxi_zones), NULL,
            pickup_location_id::varchar) AS pickup_location_id,
        if(dropoff_location_id IN (SELECT locationid FROM taxi_zones), NULL,
            dropoff_location_id::varchar) AS dropoff_location_id
    FROM fact
) ON COLUMNS(* EXCLUDE trip) INTO NAME column_name VALUE missing_value
