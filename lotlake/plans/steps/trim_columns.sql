SELECT COLUMNS(*) AS 'raw_\0', trim(COLUMNS(*), ' ')
FROM (SELECT first_name, last_name, country, car_name, car_model FROM car_transactions)
