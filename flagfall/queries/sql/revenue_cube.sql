SELECT grouping(pickup_month, borough, vendor_id, rate_code_id)::int AS totalled, pickup_month,
    borough, vendor_id, rate_code_id, count(*) AS trips, sum(total_amount) AS revenue,
    avg(fare_amount) AS avg_fare
FROM (SELECT *, date_trunc('month', pickup_date)::date AS pickup_month FROM {fct_trips})
LEFT JOIN taxi_zones ON locationid = pickup_location_id
GROUP BY CUBE (pickup_month, borough, vendor_id, rate_code_id) HAVING trips > 0
