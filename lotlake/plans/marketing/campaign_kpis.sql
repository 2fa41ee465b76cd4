-- uses: clean_ad_events
SELECT
    campaignid,
    count(*) AS events,
    sum(impression)::BIGINT AS impressions,
    sum(click)::BIGINT AS clicks,
    sum(conversion)::BIGINT AS conversions,
    sum(if(isfinite(cost), cost, 0)) AS spend,
    clicks / nullif(impressions, 0) AS ctr,
    conversions / nullif(clicks, 0) AS conversion_rate,
    spend / nullif(conversions, 0) AS cost_per_conversion
FROM clean_ad_events
GROUP BY campaignid
