SELECT
    cost AS raw_cost,
    CASE
        WHEN regexp_full_match(cost, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
            THEN CAST(trim(cost, ' ') AS FLOAT)
        ELSE 0
    END::DOUBLE AS cost
FROM ad_events
