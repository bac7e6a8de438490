WITH calendar AS {dim_date}, used AS (FROM {fct_trips} JOIN calendar ON date_key = pickup_date),
days AS (
    SELECT is_weekend, count(*)::int AS calendar_days FROM calendar
    WHERE date_key BETWEEN (SELECT min(date_key) FROM used) AND (SELECT max(date_key) FROM used)
    GROUP BY ALL
)
SELECT is_weekend, pickup_hour, count(*) AS trips, calendar_days,
    trips / calendar_days AS trips_per_day, avg(fare_amount) AS avg_fare,
    3600 * sum(trip_distance) / nullif(sum(date_sub('second', pickup_at, dropoff_at)), 0) AS avg_mph
FROM used JOIN days USING (is_weekend) GROUP BY is_weekend, pickup_hour, calendar_days
