-- uses: ranked_ad_events
WITH compared AS (
    SELECT
        *,
        first(event_type) OVER (PARTITION BY ad_id, timestamp ORDER BY place) AS kept_type
    FROM ranked_ad_events
)
SELECT
    ad_id, timestamp,
    count(*) AS row_count,
    count(DISTINCT (campaignid, event_type, cost, device_type, car_name, country)) AS versions,
    concat_ws(
        ',',
        if(count(DISTINCT [campaignid]) > 1, 'campaignid', NULL),
        if(count(DISTINCT [car_name]) > 1, 'car_name', NULL),
        if(count(DISTINCT [cost]) > 1, 'cost', NULL),
        if(count(DISTINCT [country]) > 1, 'country', NULL),
        if(count(DISTINCT [device_type]) > 1, 'device_type', NULL),
        if(count(DISTINCT [event_type]) > 1, 'event_type', NULL)
    ) AS differing_columns,
    coalesce(
        string_agg(DISTINCT event_type, ',' ORDER BY event_type) FILTER (event_type <> kept_type),
        ''
    ) AS lost_event_types
FROM compared
GROUP BY ad_id, timestamp
HAVING versions > 1
