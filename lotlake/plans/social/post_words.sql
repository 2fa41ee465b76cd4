-- Every cleaned post with its words.
-- uses: clean_social_posts
SELECT *, regexp_extract_all(lower(coalesce(post_content, '')), '[\pL\p{Nd}]+') AS words
FROM clean_social_posts
