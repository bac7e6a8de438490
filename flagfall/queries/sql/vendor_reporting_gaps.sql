WITH active AS (
    SELECT vendor_id, pickup_date, count(*) AS trips FROM {fct_trips}
    WHERE vendor_id IS NOT NULL GROUP BY ALL
)
SELECT a.vendor_id, a.pickup_date + 1 AS gap_start, b.pickup_date - 1 AS gap_end,
    (gap_end - gap_start + 1)::int AS gap_days, a.trips AS trips_before, b.trips AS trips_after
FROM active AS a ASOF JOIN active AS b ON a.vendor_id = b.vendor_id AND a.pickup_date < b.pickup_date
WHERE gap_days > 0
