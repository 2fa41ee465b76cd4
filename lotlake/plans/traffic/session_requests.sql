-- Every dated request with the start of its session.
-- uses: dated_requests
SELECT
    * EXCLUDE (pause),
    max(timestamp) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY ip ORDER BY timestamp)
        AS session_start
FROM (
    SELECT *, epoch(timestamp - lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp)) AS pause
    FROM dated_requests
)
