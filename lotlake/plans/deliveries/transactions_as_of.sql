-- uses: daily_transactions
SELECT DISTINCT ON (transaction_id) * EXCLUDE (landed_on)
FROM daily_transactions
WHERE landed_on <= DATE '2024-06-30'
ORDER BY landed_on DESC
