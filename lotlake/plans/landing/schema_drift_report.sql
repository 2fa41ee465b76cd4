-- uses: csv_cells
WITH pairs AS (
    SELECT *, lag(file_id) OVER arrival AS previous_file_id, lag(header) OVER arrival AS earlier
    FROM (SELECT DISTINCT file_id, sender, file_name, landed_on, header FROM csv_cells)
    WINDOW arrival AS (PARTITION BY sender, file_name ORDER BY landed_on, file_id)
), names AS (
    SELECT
        *,
        [name FOR name, place IN header IF list_position(header, name) = place] AS new_names,
        [name FOR name, place IN earlier IF list_position(earlier, name) = place] AS old_names
    FROM pairs
    WHERE header <> earlier
)
SELECT
    file_id, sender, file_name, landed_on, previous_file_id,
    array_to_string(list_sort([name FOR name IN new_names IF name NOT IN old_names]), ',') AS added,
    array_to_string(list_sort([name FOR name IN old_names IF name NOT IN new_names]), ',')
        AS removed,
    [name FOR name IN new_names IF name IN old_names]
        <> [name FOR name IN old_names IF name IN new_names] AS reordered
FROM names
