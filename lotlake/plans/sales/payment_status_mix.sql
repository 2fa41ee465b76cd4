-- uses: upsert_transactions
SELECT
    date_trunc('month', transaction_date)::DATE AS month,
    lower(payment_method) AS payment_method,
    count(*) AS transactions,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'refunded') AS refunded,
    transactions - completed - pending - failed - cancelled - refunded AS other,
    coalesce(sum(amount) FILTER (status = 'completed'), 0) AS completed_revenue,
    failed / transactions AS failure_rate
FROM (SELECT *, lower(transaction_status) AS status FROM upsert_transactions)
WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
