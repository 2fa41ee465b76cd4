SELECT nullif(COLUMNS(* EXCLUDE (landed_on)), '')
FROM ad_events
WHERE ad_id <> '' AND campaignid <> '' AND event_type <> '' AND timestamp <> ''
