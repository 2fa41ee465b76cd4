-- uses: parsed_log_lines
SELECT
    strftime(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date,
    count(*) FILTER (landed_on < DATE '2024-12-01') AS rows_before,
    count(*) FILTER (landed_on >= DATE '2024-12-01') AS rows_added,
    count(*) AS rows_after
FROM parsed_log_lines
WHERE ip IS NOT NULL
GROUP BY ALL
