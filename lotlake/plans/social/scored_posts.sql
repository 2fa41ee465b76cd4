-- uses: post_words
WITH scores AS (
    SELECT post_content, sum(weight)::BIGINT AS score
    FROM (
        SELECT post_content, unnest(words) AS word
        FROM (SELECT DISTINCT post_content, words FROM post_words)
    )
    JOIN sentiment_lexicon USING (word)
    GROUP BY post_content
)
SELECT * EXCLUDE (words) REPLACE (coalesce(score, 0) AS score)
FROM post_words LEFT JOIN scores USING (post_content)
