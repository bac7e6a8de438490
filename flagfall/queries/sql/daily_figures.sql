-- The daily mart of the table `fact`.
SELECT pickup_date AS trip_date, count(*) AS trips, sum(total_amount) AS total_revenue,
    avg(fare_amount) AS avg_fare,
    floor(1000 * count(*) FILTER (payment_type_id = 1) / count(*) + 0.5) / 10 AS pct_paid_by_card
FROM fact GROUP BY ALL
