-- uses: session_requests
SELECT
    ip, session_start,
    max(timestamp) AS session_end,
    date_diff('second', session_start, session_end) AS duration_seconds,
    count(*) AS requests,
    count(*) FILTER (status BETWEEN 400 AND 599) AS errors
FROM session_requests
GROUP BY ip, session_start
