-- uses: make_monthly_overview
WITH talk AS (
    SELECT make, month, mean_score, unnest([0, 1, 2]) AS lag_months
    FROM make_monthly_overview
    WHERE posts > 0
), sales AS (
    SELECT make, month, transactions FROM make_monthly_overview WHERE transactions > 0
)
SELECT
    talk.make, lag_months,
    count(transactions) AS pairs,
    CASE
        WHEN pairs < 3 OR count(DISTINCT transactions) = 1 THEN NULL
        WHEN count(DISTINCT mean_score) FILTER (transactions > 0) = 1 THEN NULL
        WHEN abs(corr(mean_score, transactions)) < 1e-9 THEN 0
        ELSE corr(mean_score, transactions)
    END AS correlation
FROM talk
LEFT JOIN sales ON sales.make = talk.make AND sales.month = talk.month + to_months(lag_months)
GROUP BY talk.make, lag_months
