-- uses: scored_posts
WITH complaints AS (
    SELECT
        car_make, date_trunc('month', timestamp)::DATE AS month, post_content, score,
        max(coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0)) AS engagement,
        count(*) AS copies
    FROM scored_posts
    WHERE timestamp IS NOT NULL AND score < 0
    GROUP BY ALL
)
SELECT
    car_make, month,
    (row_number() OVER (PARTITION BY car_make, month ORDER BY engagement DESC, score, post_content))
        ::INTEGER AS position,
    post_content, score, engagement, copies
FROM complaints
QUALIFY position <= 3
