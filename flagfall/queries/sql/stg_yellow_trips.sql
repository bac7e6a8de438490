SELECT * EXCLUDE (year, month, failed) FROM {judged_rows}
