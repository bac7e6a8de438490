WITH totals AS (
    SELECT 'agg_daily_kpis' AS mart, sum(trips)::bigint AS mart_trips FROM {agg_daily_kpis}
    UNION ALL SELECT 'agg_pickup_zone', sum(trips)::bigint FROM {agg_pickup_zone}
    UNION ALL SELECT 'agg_hour_of_day', sum(trips)::bigint FROM {agg_hour_of_day}
)
SELECT *, coalesce(mart_trips = fact_rows, true) AS passed
FROM (
    SELECT 'built' AS stage, *, (SELECT count(*) FROM {fct_trips}) AS fact_rows FROM totals
    UNION ALL SELECT 'stale', *, (SELECT count(*) FROM {fct_trips_incremental}) FROM totals
)
