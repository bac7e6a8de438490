WITH declared AS (
    SELECT upload_id, unnest((
        SELECT list(struct_pack(declared_name := column_name, declared_type := CASE column_type
            WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END))
        FROM (DESCRIBE SELECT * EXCLUDE (year, month) FROM bronze_trips)
    ), recursive := true)
    FROM landing_files WHERE file_columns IS NOT NULL
), listed AS (
    SELECT upload_id, unnest(file_columns, recursive := true),
        generate_subscripts(file_columns, 1) AS position
    FROM landing_files
), found AS (
    SELECT upload_id, column_name AS found_name, column_type AS found_type,
        if(strlen(column_name) = length(column_name), lower(column_name), NULL) AS folded,
        row_number() OVER (PARTITION BY upload_id, folded ORDER BY position) AS occurrence
    FROM listed
), findings AS (
    SELECT coalesce(d.upload_id, f.upload_id) AS upload_id,
        CASE WHEN declared_name IS NULL THEN 'extra' WHEN occurrence IS NULL THEN 'missing'
            WHEN found_type IS DISTINCT FROM declared_type THEN 'type_differs'
            WHEN found_name <> declared_name THEN 'case_differs' END AS finding,
        declared_name, declared_type, found_name, found_type
    FROM declared AS d
    FULL JOIN found AS f
        ON d.upload_id = f.upload_id AND declared_name = if(occurrence = 1, folded, NULL)
), losses AS (
    SELECT upload_id, declared_name, count(*) AS lost
    FROM (SELECT upload_id, unnest(split(unfit_columns, ',')) AS declared_name FROM {schema_conform})
    GROUP BY ALL
)
SELECT findings.*, if(finding = 'type_differs', coalesce(lost, 0), NULL) AS unfit_values
FROM findings LEFT JOIN losses USING (upload_id, declared_name)
WHERE finding IS NOT NULL
