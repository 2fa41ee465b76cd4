-- uses: clean_transactions
WITH models AS (
    SELECT
        country, year(transaction_date)::INTEGER AS sale_year, car_name, car_model,
        count(*) AS transactions,
        coalesce(sum(amount), 0) AS revenue
    FROM clean_transactions
    WHERE transaction_date IS NOT NULL AND car_name IS NOT NULL AND car_model IS NOT NULL
    GROUP BY ALL
), year_before AS (
    SELECT country, sale_year + 1 AS sale_year, car_name, car_model, transactions AS sold
    FROM models
)
SELECT
    country, sale_year,
    (row_number() OVER (market ORDER BY transactions DESC, car_name, car_model))::INTEGER
        AS position,
    car_name, car_model, transactions, revenue,
    transactions / sum(transactions) OVER market AS share,
    coalesce(sold, 0) AS previous_transactions
FROM models LEFT JOIN year_before USING (country, sale_year, car_name, car_model)
WINDOW market AS (PARTITION BY country, sale_year)
QUALIFY position <= 5
