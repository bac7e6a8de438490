SELECT * EXCLUDE (is_new),
    CASE WHEN count(*) OVER trip = 2 THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'kept' END
        AS merge_action
FROM (SELECT *, false AS is_new FROM {fct_trips} UNION ALL SELECT *, true FROM {delivered_trips})
WINDOW trip AS (PARTITION BY trip_key)
QUALIFY is_new = bool_or(is_new) OVER trip
