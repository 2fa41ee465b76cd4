-- uses: daily_transactions, upsert_transactions
WITH earlier AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM daily_transactions
    WHERE landed_on <= DATE '2024-06-30'
    ORDER BY landed_on DESC
)
SELECT
    transaction_id,
    if(a.landed_on IS NULL, 'insert', 'update') AS change,
    if(change = 'insert', NULL, concat_ws(
        ',',
        if(a.amount IS DISTINCT FROM b.amount, 'amount', NULL),
        if(a.car_model IS DISTINCT FROM b.car_model, 'car_model', NULL),
        if(a.car_model_year IS DISTINCT FROM b.car_model_year, 'car_model_year', NULL),
        if(a.car_name IS DISTINCT FROM b.car_name, 'car_name', NULL),
        if(a.country IS DISTINCT FROM b.country, 'country', NULL),
        if(a.first_name IS DISTINCT FROM b.first_name, 'first_name', NULL),
        if(a.last_name IS DISTINCT FROM b.last_name, 'last_name', NULL),
        if(a.payment_method IS DISTINCT FROM b.payment_method, 'payment_method', NULL),
        if(a.transaction_date IS DISTINCT FROM b.transaction_date, 'transaction_date', NULL),
        if(a.transaction_status IS DISTINCT FROM b.transaction_status, 'transaction_status', NULL),
        if(a.zip_code IS DISTINCT FROM b.zip_code, 'zip_code', NULL)
    )) AS changed_columns,
    a.amount AS old_amount,
    b.amount AS new_amount,
    a.transaction_status AS old_status,
    b.transaction_status AS new_status
FROM upsert_transactions AS b LEFT JOIN earlier AS a USING (transaction_id)
WHERE changed_columns IS DISTINCT FROM ''
