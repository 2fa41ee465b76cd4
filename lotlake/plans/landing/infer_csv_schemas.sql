-- uses: csv_cells
SELECT
    sender, file_name, column_name,
    count(DISTINCT file_id) AS files,
    count(text) AS filled_values,
    CASE
        WHEN count(text) = 0 THEN 'string'
        WHEN count(TRY_CAST(whole AS INTEGER)) = count(text) THEN 'int'
        WHEN count(TRY_CAST(whole AS BIGINT)) = count(text) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'))
            THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (
    SELECT
        *,
        if(line_no > 1, trim(value, ' '), NULL) AS text,
        if(regexp_full_match(text, '[+-]?\d+'), text, NULL) AS whole
    FROM csv_cells
)
GROUP BY ALL
