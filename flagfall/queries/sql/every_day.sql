WITH daily AS {agg_daily_kpis}
SELECT trip_date, coalesce(trips, 0) AS trips, coalesce(total_revenue, 0) AS revenue
FROM (
    SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::date AS trip_date
    FROM daily
) LEFT JOIN daily USING (trip_date)
