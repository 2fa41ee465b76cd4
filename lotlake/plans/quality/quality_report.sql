-- uses: standard_transactions, standard_posts
WITH findings AS (
    SELECT 'ad_events' AS table_name, count(*) AS checked_rows, unnest([
        ('ad_id', 'not_null', count(*) - count(ad_id)),
        ('campaignid', 'not_null', count(*) - count(campaignid)),
        ('event_type', 'not_null', count(*) - count(event_type)),
        ('timestamp', 'not_null', count(*) - count(timestamp)),
        ('event_type', 'allowed',
            count(*) - count(*) FILTER (upper(event_type) IN ('IMPRESSION', 'CLICK', 'CONVERSION')))
    ]) AS finding
    FROM ad_events
    UNION ALL
    SELECT 'car_transactions', count(*), unnest([
        ('transaction_id', 'not_null', count(*) - count(transaction_id)),
        ('transaction_id', 'unique', count(transaction_id) - count(DISTINCT transaction_id)),
        ('amount', 'range', count(*) - count(amount)),
        ('car_model_year', 'range', count(raw_year) - count(car_model_year))
    ])
    FROM standard_transactions
    UNION ALL
    SELECT 'social_posts', count(*), unnest([
        ('likes', 'range', count(*) - count(likes)),
        ('comments', 'range', count(*) - count(comments)),
        ('shares', 'range', count(*) - count(shares)),
        ('action', 'allowed', count(*) FILTER (action = 'unknown'))
    ])
    FROM standard_posts
)
SELECT
    table_name,
    finding[1] AS column_name,
    finding[2] AS rule,
    checked_rows,
    finding[3] AS violations,
    violations = 0 AS passed
FROM findings
