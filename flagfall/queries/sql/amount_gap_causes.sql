WITH fact AS {fct_trips}
SELECT vendor_id,
    CASE WHEN abs(gap - congestion_surcharge) < 0.005 THEN 'congestion_surcharge'
        WHEN abs(gap - airport_fee) < 0.005 THEN 'airport_fee'
        WHEN abs(gap - (congestion_surcharge + airport_fee)) < 0.005 THEN 'both_surcharges'
        WHEN abs(gap - tip_amount) < 0.005 THEN 'tip_amount'
        WHEN abs(gap - tolls_amount) < 0.005 THEN 'tolls_amount'
        WHEN abs(gap - mta_tax) < 0.005 THEN 'mta_tax'
        ELSE 'other' END AS cause,
    count(*) AS trips, sum(abs(gap)) AS total_gap
FROM {amount_gaps} WHERE is_mismatched GROUP BY ALL
