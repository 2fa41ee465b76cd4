SELECT
    COLUMNS(['country', 'zip_code', 'payment_method', 'transaction_status']) AS 'raw_\0',
    amount AS raw_amount,
    coalesce(country, 'Unknown') AS country,
    coalesce(zip_code, '00000') AS zip_code,
    coalesce(payment_method, 'unknown') AS payment_method,
    coalesce(transaction_status, 'unknown') AS transaction_status,
    coalesce(amount, '0.0') AS amount
FROM car_transactions
