WITH documents AS (
    SELECT file_id, TRY_CAST(content AS JSON) AS document
    FROM landing_files
    WHERE file_name = 'social_posts.json'
), lists AS (
    SELECT
        file_id,
        CASE json_type(document)
            WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        END AS elements
    FROM documents
), posts AS (
    SELECT file_id, unnest(elements) AS post
    FROM lists
    WHERE list_bool_and([json_type(element) IS NOT DISTINCT FROM 'OBJECT' FOR element IN elements])
)
SELECT
    file_id,
    post ->> 'timestamp' AS timestamp,
    post ->> 'action' AS action,
    post ->> 'age_group' AS age_group,
    post ->> 'gender' AS gender,
    post ->> 'location' AS location,
    post ->> 'car_make' AS car_make,
    post ->> 'car_model' AS car_model,
    post ->> 'post_content' AS post_content,
    post ->> 'channel' AS channel,
    TRY_CAST(post ->> '$.engagement_metrics.likes' AS BIGINT) AS likes,
    TRY_CAST(post ->> '$.engagement_metrics.comments' AS BIGINT) AS comments,
    TRY_CAST(post ->> '$.engagement_metrics.shares' AS BIGINT) AS shares
FROM posts
