SELECT year, month, count(*) AS bronze_rows, count(*) FILTER (len(failed) > 0) AS rejected_rows,
    count(DISTINCT row(vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id,
        total_amount)) FILTER (len(failed) = 0) AS fact_rows,
    bronze_rows - rejected_rows - fact_rows AS duplicate_rows, fact_rows / bronze_rows AS retention
FROM {judged_rows} GROUP BY year, month
