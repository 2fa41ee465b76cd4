-- uses: session_requests
WITH visits AS (
    SELECT
        first(page ORDER BY timestamp, page) AS landing_page,
        count(*) AS requests,
        date_diff('second', session_start, max(timestamp)) AS duration,
        bool_or(page = '/checkout/confirm' AND status < 400) AS ordered
    FROM session_requests
    GROUP BY ip, session_start
)
SELECT
    landing_page,
    count(*) AS sessions,
    count(*) FILTER (requests = 1) AS bounces,
    bounces / sessions AS bounce_rate,
    avg(requests) AS mean_requests,
    avg(duration) AS mean_duration_seconds,
    count(*) FILTER (ordered) AS ordering_sessions
FROM visits
GROUP BY landing_page
