SELECT
    file_id,
    nullif(regexp_extract(file_name, '\.(csv|db|txt|json)$', 1), '') AS format,
    if(format IS NULL, NULL, regexp_replace(file_name, '\.[^.]*$', '')) AS table_name,
    strlen(content) AS size_bytes,
    first(file_id) OVER (PARTITION BY sender, file_name, content ORDER BY landed_on, file_id)
        AS first_file_id,
    CASE
        WHEN format IS NULL THEN 'unsupported'
        WHEN content = '' THEN 'empty'
        WHEN first_file_id <> file_id THEN 'repeat'
        ELSE 'load'
    END AS decision
FROM landing_files
