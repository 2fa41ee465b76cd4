-- Every raw transaction with cleaned values.
WITH numbers AS (
    SELECT
        *,
        CASE
            WHEN amount IS NULL THEN 0
            WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(amount, ' ') AS FLOAT)
        END AS price,
        CASE
            WHEN regexp_full_match(car_model_year, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trunc(TRY_CAST(trim(car_model_year, ' ') AS DOUBLE))
        END AS model_year
    FROM car_transactions
)
SELECT
    transaction_id,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    trim(coalesce(country, 'Unknown'), ' ') AS country,
    coalesce(zip_code, '00000') AS zip_code,
    trim(car_name, ' ') AS car_name,
    trim(car_model, ' ') AS car_model,
    CASE WHEN model_year BETWEEN 1886 AND 2024 THEN model_year END::INTEGER AS car_model_year,
    CASE WHEN price BETWEEN 0 AND 100000000 THEN price END AS amount,
    coalesce(payment_method, 'unknown') AS payment_method,
    coalesce(transaction_status, 'unknown') AS transaction_status,
    CASE
        WHEN regexp_full_match(numbers.transaction_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(numbers.transaction_date, '%m/%d/%Y')::DATE
    END AS transaction_date,
    numbers.transaction_date AS raw_time,
    numbers.car_model_year AS raw_year,
    landed_on
FROM numbers
