WITH promoted AS {bronze_month_overwrite}
FROM (WITH bronze_trips AS (FROM promoted), fact AS {fct_trips} FROM {check_counts})
