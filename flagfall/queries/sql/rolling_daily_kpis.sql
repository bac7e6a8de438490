SELECT *, (sum(trips) OVER week)::bigint AS trips_7d, sum(revenue) OVER week AS revenue_7d,
    (sum(trips) OVER four_weeks)::bigint AS trips_28d, sum(revenue) OVER four_weeks AS revenue_28d,
    sum(revenue) OVER (PARTITION BY date_trunc('month', trip_date) ORDER BY trip_date)
        AS revenue_month_to_date
FROM {every_day}
WINDOW week AS (ORDER BY trip_date ROWS 6 PRECEDING),
    four_weeks AS (ORDER BY trip_date ROWS 27 PRECEDING)
