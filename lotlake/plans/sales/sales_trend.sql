-- uses: clean_transactions
SELECT
    date_trunc('month', transaction_date)::DATE AS month,
    count(*) AS transactions,
    coalesce(sum(amount), 0) AS revenue,
    lag(revenue) OVER (ORDER BY month) AS previous_revenue,
    (revenue - previous_revenue) / nullif(previous_revenue, 0) AS growth
FROM clean_transactions
WHERE transaction_date IS NOT NULL
GROUP BY month
