-- uses: dated_requests
SELECT
    ip,
    count(*) AS requests,
    count(*) FILTER (recent >= 20) AS burst_requests,
    max(recent) AS peak_requests,
    first(timestamp ORDER BY recent DESC, timestamp) AS peak_at
FROM (
    SELECT
        ip, timestamp,
        count(*) OVER (PARTITION BY ip ORDER BY timestamp RANGE INTERVAL 59 SECONDS PRECEDING)
            AS recent
    FROM dated_requests
)
GROUP BY ip
HAVING peak_requests >= 20
