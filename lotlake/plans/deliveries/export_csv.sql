-- uses: clean_ad_events
SELECT * FROM clean_ad_events
