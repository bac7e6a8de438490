WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount) AS revenue,
        list_sort(list(date_sub('second', pickup_at, dropoff_at))) AS durations,
        list_sort(list(fare_amount)) AS fares, list_sort(list(trip_distance)) AS distances
    FROM {fct_trips} GROUP BY ALL
)
SELECT pickup_location_id, dropoff_location_id, trips, revenue,
    durations[(trips + 1) // 2] AS median_seconds, durations[(trips * 9 + 9) // 10] AS p90_seconds,
    fares[(trips + 1) // 2] AS median_fare, distances[(trips + 1) // 2] AS median_distance
FROM routes
