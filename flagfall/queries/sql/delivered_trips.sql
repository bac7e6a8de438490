WITH bronze_trips AS (FROM refresh_trips) FROM {fct_trips}
