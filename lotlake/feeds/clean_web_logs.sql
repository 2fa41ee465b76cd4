-- uses: parsed_log_lines
WITH requests AS (
    SELECT * EXCLUDE (landed_on) REPLACE (
        try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, upper(action) AS action
    )
    FROM parsed_log_lines
    WHERE ip IS NOT NULL
)
SELECT
    *,
    regexp_extract(user_agent, '^[^ ]+') AS platform,
    regexp_extract(user_agent, '\(([^)]+)\)', 1) AS os_device,
    regexp_extract(user_agent, 'AppleWebKit/\d+\.\d+') AS browser_engine,
    regexp_extract(user_agent, '(Chrome|Safari|Firefox|Edge)/[\d.]+') AS browser,
    strftime(timestamp, '%Y-%m-%d') AS date,
    strftime(timestamp, '%H') AS hour,
    CASE status // 100
        WHEN 2 THEN 'Success' WHEN 4 THEN 'Client Error' WHEN 5 THEN 'Server Error' ELSE 'Other'
    END AS status_category
FROM requests
