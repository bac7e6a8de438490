SELECT * EXCLUDE (core_area_fee) FROM refresh_trips
UNION ALL
SELECT * FROM bronze_trips ANTI JOIN refresh_trips USING (year, month)
