-- uses: enforce_types
SELECT * REPLACE (
    if(amount BETWEEN 0 AND 100000000, amount, NULL) AS amount,
    if(car_model_year BETWEEN 1886 AND 2024, car_model_year, NULL) AS car_model_year
)
FROM enforce_types
