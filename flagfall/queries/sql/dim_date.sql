SELECT d::date AS date_key, year(d)::int AS year, month(d)::int AS month, day(d)::int AS day,
    quarter(d)::int AS quarter, isodow(d)::int AS day_of_week, dayname(d) AS day_name,
    monthname(d) AS month_name, isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(d)
