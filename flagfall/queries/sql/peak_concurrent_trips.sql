WITH events AS (
    SELECT unnest([pickup_at, dropoff_at, pickup_date::timestamp]) AS moment,
        unnest([1, -1, 0]) AS change
    FROM {fct_trips}
), levels AS (
    SELECT moment, count(*) FILTER (change = 1) AS pickups,
        sum(sum(change)) OVER (ORDER BY moment) AS under_way
    FROM events GROUP BY moment
)
SELECT moment::date AS trip_date, sum(pickups)::bigint AS trips, max(under_way)::bigint AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels GROUP BY ALL HAVING trips > 0
