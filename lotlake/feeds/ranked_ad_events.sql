-- The complete ad rows, numbered within their key in the order in which they would be kept.
-- uses: standard_ad_events
SELECT
    ad_id, campaignid, event_type, timestamp, cost, device_type, car_name, country,
    row_number() OVER (
        PARTITION BY ad_id, timestamp
        ORDER BY campaignid, event_type, cost, device_type, car_name, country
    ) AS place
FROM standard_ad_events
WHERE missing IS NULL
