SELECT year, month, rule_name, count(*) FILTER (list_contains(failed, rule_name)) AS failed_rows,
    count(*) FILTER (failed = [rule_name]) AS sole_cause_rows
FROM (
    SELECT year, month, failed, unnest(['time_order', 'max_duration', 'positive_distance',
        'max_distance', 'fare', 'total', 'passengers', 'pickup_zone', 'dropoff_zone', 'period_year',
        'period_month']) AS rule_name
    FROM {judged_rows}
)
GROUP BY ALL
