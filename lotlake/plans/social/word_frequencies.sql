-- uses: post_words
WITH uses AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(words) AS word FROM post_words)
    GROUP BY word
), users AS (
    SELECT word, count(*) AS posts
    FROM (SELECT unnest(list_distinct(words)) AS word FROM post_words)
    GROUP BY word
)
SELECT (row_number() OVER (ORDER BY occurrences DESC, word))::INTEGER AS position, *
FROM uses JOIN users USING (word)
QUALIFY position <= 100
