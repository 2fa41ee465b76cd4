-- uses: clean_social_posts
WITH counts AS (
    SELECT week, hashtag, count(*) AS posts
    FROM (
        SELECT
            date_trunc('week', timestamp)::DATE AS week,
            unnest(list_distinct(regexp_extract_all(lower(post_content), '#([\pL\p{Nd}_]+)', 1)))
                AS hashtag
        FROM clean_social_posts
        WHERE timestamp IS NOT NULL
    )
    GROUP BY ALL
), gains AS (
    SELECT counts.*, coalesce(earlier, 0) AS previous_posts, posts - previous_posts AS gain
    FROM counts
    LEFT JOIN (SELECT week + 7 AS week, hashtag, posts AS earlier FROM counts) USING (week, hashtag)
)
SELECT
    week,
    (row_number() OVER (PARTITION BY week ORDER BY gain DESC, hashtag))::INTEGER AS position,
    hashtag, posts, previous_posts, gain
FROM gains
WHERE gain > 0
QUALIFY position <= 10
