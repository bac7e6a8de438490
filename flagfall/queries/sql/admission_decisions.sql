-- Keys are assumed to decode to valid UTF-8; the other case has a test of its own.
WITH messages AS (
    SELECT DISTINCT message_id, sent_at,
        if(json_valid(body), body, 'null')::json -> 'Records' AS records
    FROM bucket_events
), announced AS (
    SELECT message_id, sent_at, generate_subscripts(records::json[], 1)::int AS record_no,
        unnest(records::json[]) AS record
    FROM messages WHERE json_type(records) = 'ARRAY'
    UNION ALL
    SELECT message_id, sent_at, 0, NULL FROM messages
    WHERE json_type(records) IS DISTINCT FROM 'ARRAY'
), decoded AS (
    SELECT message_id, sent_at, record_no, record ->> '$.s3.bucket.name' AS bucket_name,
        url_decode(replace(record ->> '$.s3.object.key', '+', ' ')) AS object_key
    FROM announced
)
SELECT decoded.*, size_bytes,
    CASE WHEN record_no = 0 THEN 'bad_message'
        WHEN regexp_full_match(object_key, 'landing/yellow_tripdata_[0-9]{4}-[0-9]{2}[.]parquet')
            IS NOT TRUE THEN 'skip_invalid_key'
        WHEN size_bytes IS NULL THEN 'skip_head_object_failed'
        WHEN size_bytes <= 0 THEN 'skip_empty_object'
        ELSE 'partition_registered' END AS outcome,
    object_key[25:28] AS year, object_key[30:31] AS month
FROM decoded LEFT JOIN bucket_objects ON object_path = bucket_name || '/' || object_key
