WITH ends AS (
    SELECT unnest([pickup_location_id, dropoff_location_id]) AS zone_id,
        hour(unnest([pickup_at, dropoff_at])) AS hour_of_day, unnest([-1, 1]) AS flow
    FROM {fct_trips}
)
SELECT zone_id, hour_of_day::int AS hour_of_day, count(*) FILTER (flow < 0) AS pickups,
    count(*) FILTER (flow > 0) AS dropoffs, dropoffs - pickups AS net_inflow,
    (sum(net_inflow) OVER (PARTITION BY zone_id ORDER BY hour_of_day))::bigint AS running_inflow
FROM (SELECT zone_id, unnest(range(24)) AS hour_of_day FROM ends GROUP BY zone_id)
LEFT JOIN ends USING (zone_id, hour_of_day)
GROUP BY zone_id, hour_of_day
