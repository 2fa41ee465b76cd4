-- uses: clean_transactions
SELECT
    lower(first_name) AS first_name, lower(last_name) AS last_name, zip_code,
    count(*) AS purchases,
    coalesce(sum(amount), 0) AS revenue,
    min(transaction_date) AS first_purchase,
    max(transaction_date) AS last_purchase,
    (last_purchase - first_purchase) / nullif(purchases - 1, 0) AS mean_gap_days,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM clean_transactions
WHERE transaction_date IS NOT NULL AND first_name <> '' AND last_name <> ''
GROUP BY 1, 2, 3
