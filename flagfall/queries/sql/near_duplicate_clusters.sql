WITH RECURSIVE fact AS {fct_trips}, links AS (
    SELECT a.trip_key AS source, b.trip_key AS target
    FROM fact AS a JOIN fact AS b USING (pickup_location_id, dropoff_location_id)
    WHERE a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND a.trip_key <> b.trip_key
        AND abs(epoch_us(a.pickup_at) - epoch_us(b.pickup_at)) <= 5000000
        AND abs(epoch_us(a.dropoff_at) - epoch_us(b.dropoff_at)) <= 5000000
), reached AS (
    FROM links
    UNION SELECT reached.source, links.target FROM reached JOIN links ON links.source = reached.target
), clusters AS (
    SELECT source, count(*) AS cluster_size, min(row(pickup_at, dropoff_at, total_amount)) AS head
    FROM reached JOIN fact ON trip_key = target GROUP BY source
)
SELECT vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, total_amount,
    cluster_size, head[1] AS lead_pickup_at, head[2] AS lead_dropoff_at, head[3] AS lead_total_amount,
    head = row(pickup_at, dropoff_at, total_amount) AS is_lead
FROM fact JOIN clusters ON trip_key = source
