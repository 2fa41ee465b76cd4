-- uses: standard_transactions
SELECT raw_time AS raw_transaction_date, transaction_date FROM standard_transactions
