-- uses: ranked_ad_events, clean_transactions, clean_web_logs, clean_social_posts
WITH counts (dataset, raw_rows, accepted, loaded_rows, dated) AS (
    SELECT
        'ad_events', (SELECT count(*) FROM ad_events), count(*),
        count(*) FILTER (place = 1), count(timestamp) FILTER (place = 1)
    FROM ranked_ad_events
    UNION ALL
    SELECT
        'car_transactions', (SELECT count(*) FROM car_transactions),
        (SELECT count(*) FROM car_transactions), count(*), count(transaction_date)
    FROM clean_transactions
    UNION ALL
    SELECT 'web_logs', (SELECT count(*) FROM web_logs), count(*), count(*), count(timestamp)
    FROM clean_web_logs
    UNION ALL
    SELECT 'social_posts', (SELECT count(*) FROM social_posts), count(*), count(*), count(timestamp)
    FROM clean_social_posts
)
SELECT
    dataset, raw_rows,
    raw_rows - accepted AS rejected_rows,
    accepted - loaded_rows AS duplicate_rows,
    loaded_rows,
    loaded_rows - dated AS undated_rows
FROM counts
