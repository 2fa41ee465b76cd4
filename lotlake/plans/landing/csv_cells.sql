-- One row per line and header name of every dropped CSV file. Line 1 is the header.
WITH files AS (
    SELECT
        * EXCLUDE (content),
        [line FOR line IN string_split(replace(content, e'\r\n', e'\n'), e'\n') IF line <> '']
            AS lines
    FROM landing_files
    WHERE ends_with(file_name, '.csv')
), records AS (
    SELECT
        * EXCLUDE (line),
        [
            if(regexp_full_match(field, '".*"'), replace(field[2:-2], '\"', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
        ] AS fields
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM files
    )
), headers AS (
    SELECT file_id, [lower(name) FOR name IN fields] AS header FROM records WHERE line_no = 1
)
SELECT * EXCLUDE (fields), nullif(fields[list_position(header, column_name)], '') AS value
FROM records
JOIN (SELECT *, unnest(list_distinct(header)) AS column_name FROM headers) USING (file_id)
