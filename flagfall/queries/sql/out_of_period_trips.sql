SELECT year, month, date_trunc('month', pickup_at)::date AS pickup_month, count(*) AS row_count,
    count(*) FILTER (list_has_all(['period_year', 'period_month'], failed)) AS otherwise_valid,
    min(pickup_at) AS first_pickup, max(pickup_at) AS last_pickup
FROM {judged_rows}
WHERE pickup_at IS NOT NULL AND list_has_any(['period_year', 'period_month'], failed)
GROUP BY ALL
