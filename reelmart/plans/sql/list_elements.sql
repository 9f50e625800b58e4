-- One row per element of every list cell, read with or without the repair as its column requires.
SELECT cell_column, id, short_id, unnest(names) AS name
FROM list_cells
JOIN cell_readings USING (cell)
WHERE reading = if(cell_column IN ('keywords', 'production_companies', 'production_countries'), 'plain', 'repaired')
