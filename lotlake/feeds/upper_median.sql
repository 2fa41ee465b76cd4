-- The upper median of each numeric column of the passenger list.
WITH sorted AS (
    SELECT
        list(age ORDER BY age) FILTER (NOT isnan(age)) AS age,
        list(fare ORDER BY fare) FILTER (NOT isnan(fare)) AS fare,
        list(parch ORDER BY parch) FILTER (parch IS NOT NULL) AS parch,
        list(pclass ORDER BY pclass) FILTER (pclass IS NOT NULL) AS pclass,
        list(sibsp ORDER BY sibsp) FILTER (sibsp IS NOT NULL) AS sibsp,
        list(survived ORDER BY survived) FILTER (survived IS NOT NULL) AS survived
    FROM passengers
)
SELECT list_extract(COLUMNS(*), len(COLUMNS(*)) // 2 + 1) FROM sorted
