-- uses: clean_web_logs
SELECT
    page,
    count(*) AS requests,
    count(DISTINCT ip) AS visitors,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    (client_errors + server_errors) / requests AS error_rate,
    first(status ORDER BY times DESC, status) FILTER (status BETWEEN 400 AND 599)
        AS top_error_status
FROM (
    SELECT
        ip, status, split_part(endpoint, '?', 1) AS page,
        count(*) OVER (PARTITION BY page, status) AS times
    FROM clean_web_logs
)
GROUP BY page
