-- All 27 checks, over `bronze_trips`, the lookups, the table `fact` and aggregates built from it.
WITH dimension_keys AS (
    SELECT 'stg_taxi_zones' AS model, 'zone_id' AS column_name, locationid::varchar AS value
    FROM taxi_zones
    UNION ALL SELECT 'dim_zone', 'zone_id', locationid::varchar FROM taxi_zones
    UNION ALL SELECT 'dim_date', 'date_key', date_key::varchar FROM {dim_date}
    UNION ALL SELECT 'dim_vendor', 'vendor_id', vendor_id::varchar FROM meter_vendors
    UNION ALL SELECT 'dim_payment_type', 'payment_type_id', payment_type_id::varchar
    FROM payment_types
    UNION ALL SELECT 'dim_rate_code', 'rate_code_id', rate_code_id::varchar FROM rate_codes
    UNION ALL SELECT 'fct_trips', 'trip_key', trip_key FROM fact
), found(model, column_name, check_name) AS (
    SELECT model, column_name, 'not_null' FROM dimension_keys WHERE value IS NULL
    UNION ALL SELECT model, column_name, 'unique' FROM dimension_keys
    GROUP BY model, column_name, value HAVING count(value) > 1
    UNION ALL SELECT 'stg_yellow_trips', 'pickup_at', 'not_null' FROM bronze_trips
    WHERE tpep_pickup_datetime IS NULL
    UNION ALL SELECT 'stg_yellow_trips', 'dropoff_at', 'not_null' FROM bronze_trips
    WHERE tpep_dropoff_datetime IS NULL
    UNION ALL SELECT 'dim_payment_type', 'payment_type_id', 'accepted_values' FROM payment_types
    WHERE payment_type_id NOT BETWEEN 0 AND 6 GROUP BY payment_type_id
    UNION ALL SELECT 'fct_trips', column_name, 'relationships' FROM {orphaned_keys}
    UNION ALL SELECT 'fct_trips', 'total_amount', 'amount_total' FROM {amount_gaps}
    WHERE is_mismatched
    UNION ALL SELECT 'agg_pickup_zone', 'trips', 'rollup_total'
    FROM fact LEFT JOIN taxi_zones ON locationid = pickup_location_id
    HAVING count(locationid) NOT IN (0, count(*))
), suite(model, column_name, check_name) AS (
    SELECT model, column_name, unnest(['not_null', 'unique'])
    FROM (VALUES ('stg_taxi_zones', 'zone_id'), ('dim_zone', 'zone_id'), ('dim_date', 'date_key'),
        ('dim_vendor', 'vendor_id'), ('dim_payment_type', 'payment_type_id'),
        ('dim_rate_code', 'rate_code_id'), ('fct_trips', 'trip_key')) AS keyed(model, column_name)
    UNION ALL SELECT 'stg_yellow_trips', unnest(['pickup_at', 'dropoff_at']), 'not_null'
    UNION ALL SELECT 'dim_payment_type', 'payment_type_id', 'accepted_values'
    UNION ALL SELECT 'fct_trips', unnest(['pickup_date', 'vendor_id', 'payment_type_id',
        'rate_code_id', 'pickup_location_id', 'dropoff_location_id']), 'relationships'
    UNION ALL SELECT 'fct_trips', 'total_amount', 'amount_total'
    UNION ALL SELECT unnest(['agg_daily_kpis', 'agg_pickup_zone', 'agg_hour_of_day']), 'trips',
        'rollup_total'
)
SELECT suite.*, count(found.model) AS violations,
    CASE WHEN violations = 0 THEN 'pass' WHEN suite.check_name = 'amount_total' THEN 'warn'
        ELSE 'fail' END AS status
FROM suite LEFT JOIN found USING (model, column_name, check_name)
GROUP BY suite.model, suite.column_name, suite.check_name
