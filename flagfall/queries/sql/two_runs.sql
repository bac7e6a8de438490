-- Builds over the tables `first_bronze` and then `second_bronze` in one warehouse.
WITH first_fact AS (WITH bronze_trips AS (FROM first_bronze) FROM {fct_trips}),
first_run AS (WITH bronze_trips AS (FROM first_bronze), fact AS (FROM first_fact) FROM {run_report}),
fact_built AS (FROM first_run WHERE model = 'fct_trips' AND status <> 'skipped'),
second_run AS (
    WITH bronze_trips AS (FROM second_bronze), fact AS (
        FROM first_fact WHERE EXISTS (FROM fact_built)
        UNION ALL
        FROM {fct_trips}
        WHERE NOT EXISTS (FROM fact_built) OR pickup_at > (SELECT max(pickup_at) FROM first_fact)
    )
    FROM {run_report}
)
SELECT 1 AS run_no, model, status, row_count, violations FROM first_run
UNION ALL
SELECT 2, model, b.status, coalesce(b.row_count, a.row_count), b.violations
FROM first_run AS a JOIN second_run AS b USING (model)
