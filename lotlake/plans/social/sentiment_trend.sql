-- uses: scored_posts
SELECT
    timestamp::DATE AS day, car_make,
    count(*) AS posts,
    count(*) FILTER (score > 0) AS positive_posts,
    count(*) FILTER (score < 0) AS negative_posts,
    avg(score) AS mean_score
FROM scored_posts
WHERE timestamp IS NOT NULL
GROUP BY ALL
