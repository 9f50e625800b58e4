-- One row per element of the repaired cast and crew cells.
SELECT cell_column, id, unnest(items) AS item
FROM list_cells
JOIN cell_readings USING (cell)
WHERE reading = 'repaired' AND cell_column IN ('cast_list', 'crew')
