-- uses: standard_posts
SELECT * EXCLUDE (raw_time, landed_on) FROM standard_posts
