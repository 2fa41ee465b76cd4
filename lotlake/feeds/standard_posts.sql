-- Every raw post with cleaned values.
SELECT
    CASE
        WHEN regexp_full_match(raw.timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}')
            THEN try_strptime(rpad(raw.timestamp, 23, '0'), '%Y-%m-%dT%H:%M:%S.%g')
    END AS timestamp,
    CASE
        WHEN lower(trim(action, ' ')) IN (
            'viewed_post', 'liked_post', 'commented_on_post', 'shared_post', 'bookmarked_post'
        ) THEN lower(trim(action, ' '))
        ELSE 'unknown'
    END AS action,
    trim(coalesce(age_group, 'unknown'), ' ') AS age_group,
    trim(coalesce(gender, 'unknown'), ' ') AS gender,
    trim(coalesce(location, 'unknown'), ' ') AS location,
    trim(coalesce(car_make, 'unknown'), ' ') AS car_make,
    trim(coalesce(car_model, 'unknown'), ' ') AS car_model,
    trim(post_content, ' ') AS post_content,
    if(engagement_metrics.likes > 1000, NULL, coalesce(engagement_metrics.likes, 0)) AS likes,
    if(engagement_metrics.comments > 500, NULL, coalesce(engagement_metrics.comments, 0))
        AS comments,
    if(engagement_metrics.shares > 200, NULL, coalesce(engagement_metrics.shares, 0)) AS shares,
    raw.timestamp AS raw_time,
    landed_on
FROM social_posts AS raw
