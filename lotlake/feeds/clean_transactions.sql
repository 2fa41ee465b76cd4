-- uses: standard_transactions
SELECT * EXCLUDE (raw_time, raw_year, landed_on)
FROM standard_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY first_name, last_name, country, zip_code, car_name, car_model, car_model_year,
        amount, payment_method, transaction_status, transaction_date
) = 1
