-- uses: clean_transactions
SELECT
    (4 - bit_count(grouping(sale_year, country, car_name, car_model)))::INTEGER AS level,
    sale_year, country, car_name, car_model,
    count(*) AS transactions,
    coalesce(sum(amount), 0) AS revenue,
    avg(amount) AS mean_amount
FROM (SELECT *, year(transaction_date)::INTEGER AS sale_year FROM clean_transactions)
GROUP BY ROLLUP (sale_year, country, car_name, car_model)
HAVING count(*) > 0
