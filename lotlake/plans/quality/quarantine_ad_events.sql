-- uses: standard_ad_events, ranked_ad_events
SELECT missing AS reason, * EXCLUDE (missing, raw_time, landed_on)
FROM standard_ad_events
WHERE missing IS NOT NULL
UNION ALL
SELECT 'duplicate', * EXCLUDE (place) FROM ranked_ad_events WHERE place > 1
