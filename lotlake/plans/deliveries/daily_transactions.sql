-- The row that counts for each transaction id and landing day.
-- uses: standard_transactions
SELECT * EXCLUDE (raw_time, raw_year)
FROM standard_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, landed_on
    ORDER BY first_name, last_name, country, zip_code, car_name, car_model, car_model_year,
        amount, payment_method, transaction_status, transaction_date
) = 1
