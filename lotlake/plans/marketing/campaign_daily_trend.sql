-- uses: clean_ad_events
SELECT
    campaignid,
    timestamp::DATE AS day,
    sum(impression)::BIGINT AS impressions,
    sum(click)::BIGINT AS clicks,
    sum(conversion)::BIGINT AS conversions,
    sum(if(isfinite(cost), cost, 0)) AS spend,
    sum(spend) OVER (PARTITION BY campaignid ORDER BY day) AS spend_to_date,
    sum(clicks) OVER recent / nullif(sum(impressions) OVER recent, 0) AS ctr_7d
FROM clean_ad_events
WHERE timestamp IS NOT NULL
GROUP BY campaignid, day
WINDOW recent AS (PARTITION BY campaignid ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
