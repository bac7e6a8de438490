SELECT message_id, record_no, bucket_name, object_key, outcome,
    if(outcome = 'partition_registered',
        'bronze/yellow_taxi/year=' || year || '/month=' || month || object_key[8:], NULL)
        AS target_key
FROM {admission_decisions}
