-- uses: daily_transactions
SELECT
    * EXCLUDE (landed_on),
    min(landed_on) OVER (PARTITION BY transaction_id) AS first_landed_on,
    max(landed_on) OVER (PARTITION BY transaction_id) AS last_landed_on
FROM daily_transactions
QUALIFY landed_on = last_landed_on
