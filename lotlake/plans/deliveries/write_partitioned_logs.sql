-- uses: clean_web_logs
SELECT
    date,
    count(*) AS requests,
    count(DISTINCT ip) AS visitors,
    min(timestamp) AS first_request,
    max(timestamp) AS last_request
FROM clean_web_logs
GROUP BY date
