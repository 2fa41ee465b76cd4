WITH files AS (
    SELECT file_id, sender, string_split(replace(content, e'\r\n', e'\n'), e'\n') AS lines
    FROM landing_files
    WHERE file_name = 'web_logs.txt'
)
SELECT file_id, line_no::INTEGER AS line_no, sender, value
FROM (SELECT *, unnest(lines) AS value, generate_subscripts(lines, 1) AS line_no FROM files)
WHERE NOT (line_no = len(lines) AND value = '')
    AND NOT regexp_matches(
        value,
        '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} - IP: \S+ - Action: \S+ - Endpoint: \S+'
            || ' - Status: \d{3} - User-Agent: ".*"'
    )
