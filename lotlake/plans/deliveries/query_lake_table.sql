-- uses: clean_ad_events
SELECT car_name, country FROM clean_ad_events
