SELECT bucket_name, year, month,
    bucket_name || '/bronze/yellow_taxi/year=' || year || '/month=' || month || '/' AS location,
    sent_at AS registered_at, message_id
FROM {admission_decisions}
WHERE outcome = 'partition_registered'
QUALIFY row_number() OVER (PARTITION BY bucket_name, year, month ORDER BY sent_at, message_id) = 1
