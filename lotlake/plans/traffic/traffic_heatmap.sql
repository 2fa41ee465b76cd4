-- uses: dated_requests
SELECT
    (isodow(timestamp) - 1)::INTEGER AS weekday, hour,
    count(*) AS requests,
    count(DISTINCT ip) AS visitors
FROM dated_requests
GROUP BY ALL
