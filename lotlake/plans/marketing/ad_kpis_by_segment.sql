-- uses: clean_ad_events
SELECT
    grouping(device_type, country, car_name)::INTEGER AS rolled_up,
    device_type, country, car_name,
    sum(impression)::BIGINT AS impressions,
    sum(click)::BIGINT AS clicks,
    sum(conversion)::BIGINT AS conversions,
    sum(if(isfinite(cost), cost, 0)) AS spend,
    clicks / nullif(impressions, 0) AS ctr,
    conversions / nullif(clicks, 0) AS conversion_rate
FROM clean_ad_events
GROUP BY CUBE (device_type, country, car_name)
HAVING count(*) > 0
