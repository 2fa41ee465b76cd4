-- Every raw ad row with cleaned values, and the first required field that it lacks.
SELECT
    nullif(ad_id, '') AS ad_id,
    nullif(campaignid, '') AS campaignid,
    upper(nullif(event_type, '')) AS event_type,
    CASE
        WHEN regexp_full_match(raw.timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d')
            THEN try_strptime(raw.timestamp, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(raw.timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(raw.timestamp, '%Y-%m-%dT%H:%M:%SZ')
        WHEN regexp_full_match(raw.timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(raw.timestamp, '%Y-%m-%d %H:%M:%S')
    END AS timestamp,
    CASE
        WHEN regexp_full_match(cost, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
            THEN CAST(trim(cost, ' ') AS FLOAT)
        ELSE 0
    END::DOUBLE AS cost,
    upper(nullif(device_type, '')) AS device_type,
    nullif(car_name, '') AS car_name,
    nullif(country, '') AS country,
    CASE
        WHEN coalesce(raw.ad_id, '') = '' THEN 'missing_ad_id'
        WHEN coalesce(raw.campaignid, '') = '' THEN 'missing_campaignid'
        WHEN coalesce(raw.event_type, '') = '' THEN 'missing_event_type'
        WHEN coalesce(raw.timestamp, '') = '' THEN 'missing_timestamp'
    END AS missing,
    raw.timestamp AS raw_time,
    landed_on
FROM ad_events AS raw
