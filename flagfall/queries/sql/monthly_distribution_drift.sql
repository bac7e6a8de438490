WITH binned AS (
    SELECT date_trunc('month', pickup_date)::date AS pickup_month,
        unnest(['trip_distance', 'fare_amount', 'trip_duration_min']) AS measure,
        least(floor(unnest([trip_distance, fare_amount / 5, trip_duration_min / 5])), 19)::int AS bin
    FROM {fct_trips}
), shares AS (
    SELECT pickup_month, measure, trips, bin, (coalesce(counts[bin], 0) + 0.5) / (trips + 10) AS share
    FROM (
        SELECT pickup_month, measure, count(*) AS trips, histogram(binned.bin) AS counts,
            unnest(range(20)) AS bin
        FROM binned GROUP BY pickup_month, measure
    )
)
SELECT p.pickup_month, p.measure, p.trips, q.trips AS previous_trips,
    sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares AS p
JOIN shares AS q
    ON q.pickup_month + INTERVAL 1 MONTH = p.pickup_month AND q.measure = p.measure AND q.bin = p.bin
GROUP BY ALL
