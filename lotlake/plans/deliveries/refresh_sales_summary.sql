-- uses: upsert_transactions
SELECT
    date_trunc('month', transaction_date)::DATE AS month, car_name, transaction_status,
    count(*) AS transactions,
    coalesce(sum(amount), 0) AS revenue
FROM upsert_transactions
GROUP BY ALL
