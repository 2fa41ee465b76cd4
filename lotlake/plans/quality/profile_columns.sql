WITH nothing AS (
    SELECT false AS is_row
), cells AS (
    -- Each table gets one more row, which isn't counted, so that an empty table is listed too.
    SELECT 'ad_events' AS table_name, *
    FROM (
        SELECT * EXCLUDE (landed_on), true AS is_row FROM ad_events
        UNION ALL BY NAME FROM nothing
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'car_transactions', *
    FROM (
        SELECT * EXCLUDE (landed_on, transaction_id), true AS is_row FROM car_transactions
        UNION ALL BY NAME FROM nothing
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'social_posts', *
    FROM (
        SELECT * EXCLUDE (landed_on, engagement_metrics), true AS is_row FROM social_posts
        UNION ALL BY NAME FROM nothing
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT
    table_name, column_name,
    count(*) FILTER (is_row) AS row_count,
    row_count - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(*) FILTER (regexp_matches(value, '^ +[^ ]|[^ ] +$')) AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY times DESC, value) AS top_value,
    max(times) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS times FROM cells)
GROUP BY table_name, column_name
