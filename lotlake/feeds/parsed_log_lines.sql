-- Every raw log line with the fields of its request as text, all null if it has none.
WITH matches AS (
    SELECT
        regexp_extract(
            value,
            '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - IP: (\S+) - Action: (\S+) - Endpoint: (\S+)'
                || ' - Status: (\d{3}) - User-Agent: "(.*)"',
            ['time', 'ip', 'action', 'endpoint', 'status', 'agent']
        ) AS found,
        landed_on
    FROM web_logs
)
SELECT
    nullif(found.time, '') AS timestamp,
    nullif(found.ip, '') AS ip,
    nullif(found.action, '') AS action,
    nullif(found.endpoint, '') AS endpoint,
    nullif(found.status, '')::INTEGER AS status,
    CASE WHEN found.ip <> '' THEN found.agent END AS user_agent,
    landed_on
FROM matches
