FROM bronze_trips WHERE year = '2024' AND month = '01'
