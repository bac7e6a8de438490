SELECT pickup_location_id, dropoff_location_id, pickup_hour, count(*) AS estimated_trips,
    (sum(count(*)) OVER ())::bigint AS fact_rows
FROM {fct_trips}
GROUP BY pickup_location_id, dropoff_location_id, pickup_hour
QUALIFY estimated_trips >= 0.0005 * fact_rows
