-- A build over `bronze_trips` that would leave the table `fact`. Skipped models have no counts.
WITH checked AS (
    SELECT model, sum(violations)::bigint AS found,
        CASE WHEN bool_or(status = 'fail') THEN 'failed' WHEN bool_or(status = 'warn') THEN 'warn'
            ELSE 'ok' END AS result
    FROM {check_counts} GROUP BY model
), models(model, size, upstream) AS (
    SELECT 'stg_yellow_trips', count(*), []::varchar[] FROM bronze_trips
    UNION ALL SELECT 'stg_taxi_zones', count(*), [] FROM taxi_zones
    UNION ALL SELECT 'dim_zone', count(*), ['stg_taxi_zones'] FROM taxi_zones
    UNION ALL SELECT 'dim_date', count(*), [] FROM {dim_date}
    UNION ALL SELECT 'dim_vendor', count(*), [] FROM meter_vendors
    UNION ALL SELECT 'dim_payment_type', count(*), [] FROM payment_types
    UNION ALL SELECT 'dim_rate_code', count(*), [] FROM rate_codes
    UNION ALL SELECT 'fct_trips', count(*), ['stg_yellow_trips'] FROM fact
    UNION ALL SELECT 'agg_daily_kpis', count(DISTINCT pickup_date),
        ['stg_yellow_trips', 'fct_trips'] FROM fact
    UNION ALL SELECT 'agg_hour_of_day', count(DISTINCT row(pickup_hour, pickup_dow)),
        ['stg_yellow_trips', 'fct_trips'] FROM fact
    UNION ALL SELECT 'agg_pickup_zone', count(*), ['stg_yellow_trips', 'fct_trips', 'dim_zone']
    FROM taxi_zones SEMI JOIN fact ON locationid = pickup_location_id
), judged AS (
    SELECT *, NOT EXISTS (FROM bronze_trips)
        OR EXISTS (FROM checked AS c WHERE c.result = 'failed' AND c.model IN upstream) AS skipped
    FROM models JOIN checked USING (model)
)
SELECT model, if(model LIKE 'stg%', 'staging', 'marts') AS layer,
    if(skipped, 'skipped', result) AS status, if(skipped, NULL, size) AS row_count,
    if(skipped, NULL, found) AS violations
FROM judged
