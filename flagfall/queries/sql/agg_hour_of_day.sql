SELECT pickup_hour, pickup_dow, count(*) AS trips FROM {fct_trips} GROUP BY ALL
