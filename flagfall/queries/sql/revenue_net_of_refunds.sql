WITH marked AS (
    SELECT pickup_date, total_amount, EXISTS (
        FROM bronze_trips AS r
        WHERE r.total_amount < 0 AND r.total_amount = -t.total_amount
            AND r.vendorid IS NOT DISTINCT FROM t.vendor_id
            AND tpep_pickup_datetime = pickup_at AND tpep_dropoff_datetime = dropoff_at
            AND pulocationid = pickup_location_id AND dolocationid = dropoff_location_id
    ) AS refunded
    FROM {fct_trips} AS t
)
SELECT pickup_date AS trip_date, count(*) AS trips, count(*) FILTER (refunded) AS refunded_trips,
    sum(total_amount) AS gross_revenue, sum(if(refunded, total_amount, 0)) AS refunded_revenue,
    sum(if(refunded, 0, total_amount)) AS net_revenue
FROM marked GROUP BY ALL
