-- uses: post_words
WITH counts AS (
    SELECT
        car_make, word,
        count(*) AS posts,
        (sum(posts) OVER (PARTITION BY word))::BIGINT AS all_posts,
        posts / all_posts AS concentration
    FROM (SELECT car_make, car_model, unnest(list_distinct(words)) AS word FROM post_words)
    WHERE word NOT IN regexp_extract_all(lower(car_make || ' ' || car_model), '[\pL\p{Nd}]+')
    GROUP BY car_make, word
)
SELECT
    car_make,
    (row_number() OVER (PARTITION BY car_make ORDER BY concentration DESC, posts DESC, word))
        ::INTEGER AS position,
    word, posts, all_posts, concentration
FROM counts
WHERE posts >= 5
QUALIFY position <= 10
