WITH promoted AS {bronze_month_overwrite}
FROM (WITH bronze_trips AS (FROM promoted) FROM {fct_trips})
