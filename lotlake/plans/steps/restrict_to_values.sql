-- uses: normalize_category
SELECT
    raw_action,
    CASE
        WHEN action IN (
            'viewed_post', 'liked_post', 'commented_on_post', 'shared_post', 'bookmarked_post'
        ) THEN action
        ELSE 'unknown'
    END AS action
FROM normalize_category
