FROM (
    SELECT split_part(object_path, '/', 1) AS bucket_name,
        object_path[length(bucket_name) + 2:] AS object_key, size_bytes, modified_at
    FROM bucket_objects
) ANTI JOIN {admission_decisions} USING (bucket_name, object_key)
WHERE regexp_full_match(object_key, 'landing/yellow_tripdata_[0-9]{4}-[0-9]{2}[.]parquet')
    AND size_bytes > 0
