-- uses: clean_web_logs
SELECT *, split_part(endpoint, '?', 1) AS page FROM clean_web_logs WHERE timestamp IS NOT NULL
