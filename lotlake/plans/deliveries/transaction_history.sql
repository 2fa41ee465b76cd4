-- uses: daily_transactions
WITH changes AS (
    SELECT * EXCLUDE (contents)
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (landed_on))) AS contents FROM daily_transactions)
    QUALIFY contents IS DISTINCT FROM
        lag(contents) OVER (PARTITION BY transaction_id ORDER BY landed_on)
)
SELECT
    * EXCLUDE (landed_on),
    (row_number() OVER days)::INTEGER AS version,
    landed_on AS valid_from,
    lead(landed_on) OVER days AS valid_to
FROM changes
WINDOW days AS (PARTITION BY transaction_id ORDER BY landed_on)
