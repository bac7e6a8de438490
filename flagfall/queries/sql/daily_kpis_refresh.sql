WITH fact AS {fct_trips_merge}
SELECT *, trip_date IN (SELECT pickup_date FROM fact WHERE merge_action <> 'kept') AS refreshed
FROM {daily_figures}
