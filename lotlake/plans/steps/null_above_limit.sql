-- uses: flatten_struct
SELECT
    COLUMNS(*) AS 'raw_\0',
    if(likes > 1000, NULL, likes) AS likes,
    if(comments > 500, NULL, comments) AS comments,
    if(shares > 200, NULL, shares) AS shares
FROM (SELECT likes, comments, shares FROM flatten_struct)
