-- uses: event_times
SELECT
    dataset,
    (landed_on - day)::INTEGER AS lag_days,
    count(*) AS row_count,
    sum(row_count) OVER (feed ORDER BY lag_days) / sum(row_count) OVER feed AS arrived_share
FROM event_times
WHERE day IS NOT NULL
GROUP BY dataset, lag_days
WINDOW feed AS (PARTITION BY dataset)
