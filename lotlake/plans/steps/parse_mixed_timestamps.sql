-- uses: standard_ad_events
SELECT raw_time AS raw_timestamp, timestamp FROM standard_ad_events
