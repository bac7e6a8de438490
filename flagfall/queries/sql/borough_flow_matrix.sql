SELECT a.borough AS pickup_borough, b.borough AS dropoff_borough, count(*) AS trips,
    sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance,
    trips / sum(trips) OVER (PARTITION BY a.borough) AS origin_share
FROM {fct_trips}
LEFT JOIN taxi_zones AS a ON a.locationid = pickup_location_id
LEFT JOIN taxi_zones AS b ON b.locationid = dropoff_location_id
GROUP BY a.borough, b.borough
