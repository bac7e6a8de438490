SELECT vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, total_amount,
    fare_amount, median_fare, trips AS route_trips,
    if(fare_amount > median_fare, 'high', 'low') AS direction
FROM {fct_trips} JOIN {route_statistics} USING (pickup_location_id, dropoff_location_id)
WHERE trips >= 5 AND fare_amount NOT BETWEEN median_fare / 2 AND median_fare * 2
