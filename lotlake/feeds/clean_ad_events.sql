-- uses: ranked_ad_events
SELECT
    * EXCLUDE (place),
    (event_type = 'IMPRESSION')::INTEGER AS impression,
    (event_type = 'CLICK')::INTEGER AS click,
    (event_type = 'CONVERSION')::INTEGER AS conversion
FROM ranked_ad_events
WHERE place = 1
