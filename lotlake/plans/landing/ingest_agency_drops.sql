-- uses: route_landing_files, csv_cells, merge_csv_schemas, locate_malformed_log_lines
WITH drops AS (
    SELECT * FROM landing_files JOIN route_landing_files USING (file_id)
), json_files AS (
    SELECT
        file_id,
        CASE json_type(document)
            WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        END AS elements,
        len([1 FOR element IN elements IF json_type(element) = 'OBJECT']) AS objects
    FROM (SELECT file_id, TRY_CAST(content AS JSON) AS document FROM drops WHERE format = 'json')
), complete_ads AS (
    SELECT
        file_id,
        row_number() OVER (
            PARTITION BY ad_id, CASE
                WHEN regexp_full_match(timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d')
                    THEN try_strptime(timestamp, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?')
                    THEN try_strptime(timestamp, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%d %H:%M:%S'])
            END
            ORDER BY
                campaignid, upper(event_type), coalesce(TRY_CAST(cost AS FLOAT), 0),
                upper(device_type), car_name, country, file_id
        ) AS place
    FROM merge_csv_schemas JOIN drops USING (file_id)
    WHERE decision = 'load' AND (ad_id || campaignid || event_type || timestamp) IS NOT NULL
), csv_files AS (
    SELECT file_id, count(DISTINCT line_no) AS csv_records
    FROM csv_cells WHERE line_no > 1 GROUP BY file_id
), ad_files AS (
    SELECT file_id, count(*) AS complete, count(*) FILTER (place > 1) AS outranked
    FROM complete_ads GROUP BY file_id
), log_files AS (
    SELECT file_id, count(*) AS malformed FROM locate_malformed_log_lines GROUP BY file_id
), counted AS (
    SELECT
        file_id,
        CASE
            WHEN decision <> 'load' THEN decision
            WHEN format = 'db' OR format = 'json' AND coalesce(objects < len(elements), true)
                THEN 'broken'
            ELSE 'loaded'
        END AS outcome,
        CASE format
            WHEN 'json' THEN objects
            WHEN 'txt' THEN len(string_split(content, chr(10))) - ends_with(content, chr(10))::INT
            ELSE coalesce(csv_records, 0)
        END AS found,
        if(file_name = 'ad_events.csv', found - coalesce(complete, 0), coalesce(malformed, 0))
            AS faulty,
        coalesce(outranked, 0) AS repeated
    FROM drops
    LEFT JOIN json_files USING (file_id)
    LEFT JOIN csv_files USING (file_id)
    LEFT JOIN ad_files USING (file_id)
    LEFT JOIN log_files USING (file_id)
)
SELECT
    file_id,
    outcome,
    if(outcome = 'loaded', found, 0) AS records,
    if(outcome = 'loaded', faulty, 0) AS rejected,
    if(outcome = 'loaded', repeated, 0) AS duplicates,
    records - rejected - duplicates AS stored
FROM counted
