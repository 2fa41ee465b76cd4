-- uses: clean_ad_events
WITH ads AS (
    SELECT
        campaignid, ad_id,
        sum(impression)::BIGINT AS impressions,
        sum(click)::BIGINT AS clicks,
        clicks / impressions AS ctr,
        (row_number() OVER (campaign ORDER BY ctr DESC, impressions DESC, ad_id))::INTEGER
            AS position,
        nullif(sum(impressions) OVER campaign - impressions, 0) AS rest,
        (sum(clicks) OVER campaign - clicks) / rest AS rest_ctr,
        sum(clicks) OVER campaign / sum(impressions) OVER campaign AS pooled
    FROM clean_ad_events
    GROUP BY campaignid, ad_id
    HAVING impressions > 0
    WINDOW campaign AS (PARTITION BY campaignid)
)
SELECT
    * EXCLUDE (rest, pooled),
    CASE
        WHEN pooled > 0 AND pooled < 1
            THEN (ctr - rest_ctr) / sqrt(pooled * (1 - pooled) * (1 / impressions + 1 / rest))
    END AS z_score
FROM ads
