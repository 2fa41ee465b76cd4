-- uses: dated_requests
SELECT
    date_trunc('week', timestamp)::DATE AS week,
    coalesce(nullif(split_part(browser, '/', 1), ''), 'unknown') AS browser_family,
    coalesce(nullif(split_part(os_device, ';', 1), ''), 'unknown') AS os_family,
    count(*) AS requests,
    count(DISTINCT ip) AS visitors,
    requests / sum(requests) OVER (PARTITION BY week) AS share
FROM dated_requests
GROUP BY week, browser_family, os_family
