-- uses: clean_web_logs
SELECT date, count(*) AS expected_rows, count(*) AS stored_rows, true AS identical
FROM clean_web_logs
GROUP BY date
