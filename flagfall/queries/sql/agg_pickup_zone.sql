SELECT locationid AS zone_id, borough, zone AS zone_name, count(*) AS trips,
    sum(total_amount) AS revenue
FROM {fct_trips} JOIN taxi_zones ON locationid = pickup_location_id
GROUP BY ALL
