WITH days AS {every_day}
SELECT d.trip_date, d.trips, if(count(h.trips) >= 4, median(h.trips), NULL) AS baseline,
    CASE WHEN baseline IS NULL THEN 'unknown' WHEN d.trips < 0.5 * baseline THEN 'low'
        WHEN d.trips > 1.5 * baseline THEN 'high' ELSE 'normal' END AS verdict
FROM days AS d
LEFT JOIN days AS h ON h.trip_date BETWEEN d.trip_date - 56 AND d.trip_date - 7
    AND isodow(h.trip_date) = isodow(d.trip_date)
GROUP BY d.trip_date, d.trips
