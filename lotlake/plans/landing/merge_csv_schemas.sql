-- uses: csv_cells
SELECT * EXCLUDE (line_no)
FROM (
    SELECT file_id, line_no, column_name, value
    FROM csv_cells
    WHERE file_name = 'ad_events.csv' AND line_no > 1
)
PIVOT (
    max(value) FOR column_name IN (
        'ad_id', 'campaignid', 'event_type', 'timestamp', 'cost', 'device_type', 'car_name',
        'country', 'placement', 'creative_version'
    )
)
