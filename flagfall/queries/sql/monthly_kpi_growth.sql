WITH monthly AS (
    SELECT date_trunc('month', pickup_date)::date AS pickup_month, count(*) AS trips,
        sum(total_amount) AS revenue, count(DISTINCT pickup_date)::int AS active_days
    FROM {fct_trips} GROUP BY ALL
)
SELECT this.*, this.trips / m.trips AS trips_vs_prior_month,
    this.revenue / nullif(m.revenue, 0) AS revenue_vs_prior_month,
    this.trips / y.trips AS trips_vs_prior_year,
    this.revenue / nullif(y.revenue, 0) AS revenue_vs_prior_year
FROM monthly AS this
LEFT JOIN monthly AS m ON m.pickup_month + INTERVAL 1 MONTH = this.pickup_month
LEFT JOIN monthly AS y ON y.pickup_month + INTERVAL 1 YEAR = this.pickup_month
