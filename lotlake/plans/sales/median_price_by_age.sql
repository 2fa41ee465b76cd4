-- uses: clean_transactions
WITH medians AS (
    SELECT
        car_name, car_model, (year(transaction_date) - car_model_year)::INTEGER AS age_years,
        count(*) AS transactions,
        list_sort(list(amount))[count(*) // 2 + 1] AS median_amount
    FROM clean_transactions
    WHERE amount > 0 AND car_name IS NOT NULL AND car_model IS NOT NULL AND age_years IS NOT NULL
    GROUP BY ALL
), when_new AS (
    SELECT car_name, car_model, median_amount::DOUBLE AS price FROM medians WHERE age_years = 0
)
SELECT medians.*, median_amount / price AS retained_value
FROM medians LEFT JOIN when_new USING (car_name, car_model)
