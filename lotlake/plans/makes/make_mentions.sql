-- The rows of the three feeds that name a make.
-- uses: clean_ad_events, clean_transactions, scored_posts
SELECT *, lower(trim(spelling, ' ')) AS make, date_trunc('month', timestamp)::DATE AS month
FROM (
    SELECT 'ad' AS feed, car_name AS spelling, timestamp, click, cost FROM clean_ad_events
    UNION ALL BY NAME
    SELECT 'sale' AS feed, car_name AS spelling, transaction_date AS timestamp, amount
    FROM clean_transactions
    UNION ALL BY NAME
    SELECT 'post' AS feed, car_make AS spelling, timestamp, score FROM scored_posts
)
WHERE make NOT IN ('', 'unknown')
