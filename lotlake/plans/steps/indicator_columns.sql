-- uses: uppercase_columns
SELECT
    event_type,
    if(event_type = 'IMPRESSION', 1, 0) AS impression,
    if(event_type = 'CLICK', 1, 0) AS click,
    if(event_type = 'CONVERSION', 1, 0) AS conversion
FROM uppercase_columns
