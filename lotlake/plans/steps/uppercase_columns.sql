SELECT
    event_type AS raw_event_type, device_type AS raw_device_type,
    upper(event_type) AS event_type, upper(device_type) AS device_type
FROM ad_events
