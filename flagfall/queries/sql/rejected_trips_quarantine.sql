SELECT * EXCLUDE (year, month, failed), array_to_string(failed, ',') AS failed_rules
FROM {judged_rows}
WHERE len(failed) > 0
