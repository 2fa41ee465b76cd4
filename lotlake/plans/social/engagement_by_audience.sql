-- uses: clean_social_posts
SELECT
    car_make, age_group, gender,
    count(*) AS posts,
    count(*) FILTER (action NOT IN ('viewed_post', 'unknown')) AS interactions,
    avg(likes) AS mean_likes,
    avg(comments) AS mean_comments,
    avg(shares) AS mean_shares,
    posts / sum(posts) OVER (PARTITION BY age_group, gender) AS share_of_voice
FROM clean_social_posts
GROUP BY car_make, age_group, gender
