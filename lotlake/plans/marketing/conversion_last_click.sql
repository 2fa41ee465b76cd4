-- uses: clean_ad_events
SELECT
    converted.ad_id,
    converted.timestamp AS converted_at,
    converted.campaignid,
    max(clicked.timestamp) AS clicked_at,
    date_diff('second', clicked_at, converted_at) AS delay_seconds
FROM (FROM clean_ad_events WHERE conversion = 1 AND timestamp IS NOT NULL) AS converted
LEFT JOIN (FROM clean_ad_events WHERE click = 1) AS clicked
    ON clicked.ad_id = converted.ad_id
    AND clicked.device_type IS NOT DISTINCT FROM converted.device_type
    AND clicked.country IS NOT DISTINCT FROM converted.country
    AND clicked.timestamp < converted.timestamp
    AND clicked.timestamp >= converted.timestamp - INTERVAL 7 DAYS
GROUP BY 1, 2, 3
