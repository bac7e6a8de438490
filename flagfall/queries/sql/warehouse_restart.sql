SELECT unnest([2, 3]) AS attempt, model, status, row_count, violations,
    if(model = 'fct_trips' AND status <> 'skipped', 0::bigint, NULL) AS new_fact_rows
FROM {warehouse_build}
