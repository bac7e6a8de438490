SELECT * EXCLUDE (trips), day_name IS NOT NULL AS in_calendar, coalesce(trips, 0) AS trips
FROM {dim_date}
FULL JOIN (SELECT pickup_date AS date_key, count(*) AS trips FROM {fct_trips} GROUP BY ALL)
    USING (date_key)
