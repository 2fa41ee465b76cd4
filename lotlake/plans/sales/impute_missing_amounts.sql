-- uses: clean_transactions
WITH by_model AS (
    SELECT car_name, car_model, list_sort(list(amount))[count(*) // 2 + 1] AS typical
    FROM clean_transactions
    WHERE amount > 0
    GROUP BY ALL
), choices AS (
    SELECT
        transaction_id, nullif(amount, 0) AS given, typical,
        (SELECT list_sort(list(amount))[count(*) // 2 + 1] FROM clean_transactions WHERE amount > 0)
            AS overall
    FROM clean_transactions LEFT JOIN by_model USING (car_name, car_model)
)
SELECT
    transaction_id,
    coalesce(given, typical, overall) AS amount,
    CASE
        WHEN given IS NOT NULL THEN 'given'
        WHEN typical IS NOT NULL THEN 'model'
        WHEN overall IS NOT NULL THEN 'overall'
        ELSE 'none'
    END AS amount_source
FROM choices
