-- uses: make_mentions
SELECT
    make,
    count(*) FILTER (feed = 'ad') AS ad_rows,
    count(*) FILTER (feed = 'sale') AS transaction_rows,
    count(*) FILTER (feed = 'post') AS post_rows,
    count(DISTINCT spelling) AS spellings,
    count(DISTINCT feed) = 3 AS in_all
FROM make_mentions
GROUP BY make
