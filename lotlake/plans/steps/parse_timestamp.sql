-- uses: standard_posts
SELECT raw_time AS raw_timestamp, timestamp FROM standard_posts
