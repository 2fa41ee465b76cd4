SELECT
    amount AS raw_amount,
    car_model_year AS raw_car_model_year,
    TRY_CAST(regexp_extract(amount, '^ *([-+.\deE]*[.\d]) *$', 1) AS FLOAT) AS amount,
    TRY_CAST(
        trunc(TRY_CAST(regexp_extract(car_model_year, '^ *([-+.\deE]*[.\d]) *$', 1) AS DOUBLE))
        AS INTEGER
    ) AS car_model_year
FROM car_transactions
