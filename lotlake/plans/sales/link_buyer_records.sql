-- uses: clean_transactions
WITH RECURSIVE records AS (
    SELECT zip_code, lower(first_name || ' ' || last_name) AS full_name, count(*) AS transactions
    FROM clean_transactions
    WHERE first_name <> '' AND last_name <> '' AND zip_code NOT IN ('', '00000')
    GROUP BY ALL
), pairs AS (
    -- levenshtein counts bytes, of which one character has up to four.
    SELECT zip_code, one.full_name AS a, other.full_name AS b
    FROM records AS one JOIN records AS other USING (zip_code)
    WHERE abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
), links AS (
    SELECT DISTINCT zip_code, a, b
    FROM (SELECT *, unnest(range(greatest(length(a), length(b)))) AS cut FROM pairs)
    WHERE left(a, cut) = left(b, cut)
        AND (substr(a, cut + 2) IN (substr(b, cut + 1), substr(b, cut + 2))
            OR substr(a, cut + 1) = substr(b, cut + 2))
), reachable (zip_code, start, full_name) AS (
    SELECT zip_code, full_name, full_name FROM records
    UNION
    SELECT links.zip_code, start, b
    FROM reachable JOIN links ON links.zip_code = reachable.zip_code AND a = full_name
)
SELECT
    zip_code,
    start AS full_name,
    max(transactions) FILTER (records.full_name = start) AS transactions,
    first(records.full_name ORDER BY transactions DESC, records.full_name) AS buyer_name,
    count(*) AS buyer_records
FROM reachable JOIN records USING (zip_code, full_name)
GROUP BY zip_code, start
