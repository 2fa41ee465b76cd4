SELECT
    * EXCLUDE (landed_on, engagement_metrics),
    engagement_metrics.likes, engagement_metrics.comments, engagement_metrics.shares
FROM social_posts
