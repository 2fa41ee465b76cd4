-- uses: dated_requests
SELECT
    date, status_category,
    count(*) AS requests,
    requests / sum(requests) OVER (PARTITION BY date) AS share
FROM dated_requests
GROUP BY date, status_category
