-- The rows of the table `fact` with the sum of their components, and whether it misses the total.
SELECT *,
    list_reduce([fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee], lambda so_far, next: so_far + next) AS summed,
    summed - total_amount AS gap,
    coalesce(abs(gap) > 0.01::double AND NOT isnan(gap), false) AS is_mismatched
FROM fact
