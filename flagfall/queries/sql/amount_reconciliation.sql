WITH fact AS {fct_trips}
SELECT trip_key, vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id,
    total_amount, round(summed, 2) AS computed_total, abs(gap) AS diff
FROM {amount_gaps} WHERE is_mismatched
