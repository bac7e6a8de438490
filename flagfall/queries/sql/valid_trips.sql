SELECT * EXCLUDE (year, month, failed) FROM {judged_rows} WHERE len(failed) = 0
