WITH loads AS (
    SELECT strftime(pickup_at, '%Y') AS year, strftime(pickup_at, '%m') AS month,
        max(pickup_at) AS last_pickup
    FROM {valid_trips} GROUP BY ALL
)
SELECT year, month, (row_number() OVER so_far)::int AS load_no, bronze_rows,
    kept.fact_rows AS loaded_trips, (sum(kept.fact_rows) OVER so_far)::bigint AS fact_rows,
    max(last_pickup) OVER so_far AS high_water_mark
FROM {silver_retention} AS kept LEFT JOIN loads USING (year, month)
WINDOW so_far AS (ORDER BY year, month)
