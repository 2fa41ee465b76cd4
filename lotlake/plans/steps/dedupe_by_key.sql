SELECT DISTINCT ON (transaction_id) * EXCLUDE (landed_on) FROM car_transactions ORDER BY ALL
