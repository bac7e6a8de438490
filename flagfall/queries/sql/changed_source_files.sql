WITH latest AS (
    FROM source_listing WHERE http_status = 200 AND content_length IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, file_name ORDER BY checked_at DESC, content_length DESC) = 1
)
SELECT bucket_name, file_name, if(object_path IS NULL, 'missing', 'size_differs') AS reason,
    content_length AS remote_size, size_bytes AS held_size
FROM latest LEFT JOIN bucket_objects ON object_path = bucket_name || '/landing/' || file_name
WHERE size_bytes IS DISTINCT FROM content_length
