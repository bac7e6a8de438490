FROM {agg_daily_kpis} ORDER BY trip_date LIMIT 5
