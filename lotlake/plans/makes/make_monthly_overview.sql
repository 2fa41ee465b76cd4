-- uses: make_mentions
SELECT
    make, month,
    count(*) FILTER (click = 1) AS clicks,
    coalesce(sum(cost) FILTER (isfinite(cost)), 0) AS spend,
    count(*) FILTER (feed = 'sale') AS transactions,
    coalesce(sum(amount), 0) AS revenue,
    count(*) FILTER (feed = 'post') AS posts,
    sum(score) / nullif(posts, 0) AS mean_score,
    if(spend > 0, revenue / spend, NULL) AS revenue_per_spend
FROM make_mentions
WHERE month IS NOT NULL
GROUP BY make, month
