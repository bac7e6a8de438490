WITH totals AS (
    SELECT date_trunc('month', pickup_date)::date AS pickup_month, borough, locationid AS zone_id,
        zone AS zone_name, count(*) AS trips, sum(total_amount) AS revenue
    FROM {fct_trips} JOIN taxi_zones ON locationid = pickup_location_id GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, borough) AS borough_share,
    (rank() OVER (PARTITION BY pickup_month, borough ORDER BY -trips, zone_id))::int AS zone_rank
FROM totals QUALIFY zone_rank <= 3
