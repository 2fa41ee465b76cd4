-- The time of every raw row as delivered, and the day that its load reads from it.
-- uses: standard_ad_events, standard_transactions, standard_posts, parsed_log_lines
SELECT 'ad_events' AS dataset, raw_time, timestamp::DATE AS day, landed_on FROM standard_ad_events
UNION ALL
SELECT 'car_transactions', raw_time, transaction_date, landed_on FROM standard_transactions
UNION ALL
SELECT 'social_posts', raw_time, timestamp::DATE, landed_on FROM standard_posts
UNION ALL
SELECT 'web_logs', timestamp, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')::DATE, landed_on
FROM parsed_log_lines
