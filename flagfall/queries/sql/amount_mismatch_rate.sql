WITH fact AS {fct_trips}
SELECT period, count(*) AS trips, count(*) FILTER (is_mismatched) AS mismatched,
    count(*) FILTER (summed IS NULL OR 'nan'::double IN (fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee)) AS unchecked,
    mismatched / trips AS mismatch_rate
FROM (SELECT *, unnest([strftime(pickup_date, '%Y-%m'), 'all']) AS period FROM {amount_gaps})
GROUP BY period
