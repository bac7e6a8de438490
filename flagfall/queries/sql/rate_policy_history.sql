WITH days AS (
    SELECT rate_code_id, pickup_date, mta_tax, improvement_surcharge,
        sum(count(*)) OVER (PARTITION BY rate_code_id, pickup_date) AS trips
    FROM {fct_trips}
    WHERE rate_code_id IS NOT NULL AND NOT isnan(mta_tax) AND NOT isnan(improvement_surcharge)
    GROUP BY rate_code_id, pickup_date, mta_tax, improvement_surcharge
    QUALIFY row_number() OVER (PARTITION BY rate_code_id, pickup_date
        ORDER BY count(*) DESC, mta_tax, improvement_surcharge) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY rate_code_id ORDER BY pickup_date) - row_number() OVER (
        PARTITION BY rate_code_id, mta_tax, improvement_surcharge ORDER BY pickup_date) AS island
    FROM days
)
SELECT rate_code_id, min(pickup_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY rate_code_id ORDER BY valid_from) AS valid_to,
    mta_tax, improvement_surcharge, sum(trips)::bigint AS trips
FROM islands GROUP BY rate_code_id, mta_tax, improvement_surcharge, island
