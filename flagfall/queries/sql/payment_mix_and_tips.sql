SELECT date_trunc('month', pickup_date)::date AS pickup_month, payment_type_id, payment_type_name,
    count(*) AS trips, trips / sum(trips) OVER (PARTITION BY pickup_month) AS trip_share,
    sum(total_amount) AS revenue, count(*) FILTER (usable AND tip_amount > 0) AS tipped_trips,
    sum(tip_amount) FILTER (usable) / nullif(sum(fare_amount) FILTER (usable), 0) AS tip_rate
FROM (SELECT *, isfinite(tip_amount) AND tip_amount >= 0 AS usable FROM {fct_trips})
LEFT JOIN payment_types USING (payment_type_id)
GROUP BY pickup_month, payment_type_id, payment_type_name
