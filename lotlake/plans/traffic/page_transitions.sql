-- uses: session_requests
SELECT
    from_page, to_page,
    count(*) AS moves,
    moves / sum(moves) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT
        page AS from_page,
        lead(page) OVER (PARTITION BY ip, session_start ORDER BY timestamp, page) AS to_page
    FROM session_requests
)
GROUP BY from_page, to_page
