SELECT * RENAME (locationid AS zone_id, zone AS zone_name) FROM taxi_zones
