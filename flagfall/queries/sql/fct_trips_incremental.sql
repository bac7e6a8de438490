WITH stored AS {fct_trips}
FROM stored
UNION ALL
FROM {fct_trips_restate_months} WHERE pickup_at > (SELECT max(pickup_at) FROM stored)
