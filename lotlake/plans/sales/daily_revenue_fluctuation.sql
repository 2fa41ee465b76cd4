-- uses: clean_transactions
WITH calendar AS (
    SELECT
        country,
        unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
            AS transaction_date
    FROM clean_transactions
    GROUP BY country
), series AS (
    SELECT country, transaction_date AS day, coalesce(sum(amount), 0) AS revenue
    FROM calendar LEFT JOIN clean_transactions USING (country, transaction_date)
    GROUP BY ALL
)
SELECT
    *,
    if(count(*) OVER earlier = 28, avg(revenue) OVER earlier, NULL) AS baseline,
    CASE
        WHEN count(DISTINCT revenue) OVER earlier > 1
            THEN (revenue - baseline) / stddev_samp(revenue) OVER earlier
    END AS z_score
FROM series
WINDOW earlier AS (PARTITION BY country ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
