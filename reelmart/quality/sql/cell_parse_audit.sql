SELECT cell_column, count(list_cells.cell_column) AS cells,
       count(list_cells.cell_column) FILTER (coalesce(list_cells.cell, '') = '') AS blank_cells,
       count(plain.names) AS parsed_unrepaired, count(repaired.names) AS parsed_repaired,
       coalesce(sum(len(plain.names)), 0)::BIGINT AS elements_unrepaired,
       coalesce(sum(len(repaired.names)), 0)::BIGINT AS elements_repaired,
       count(*) FILTER (to_json(plain.names)::VARCHAR <> to_json(repaired.names)::VARCHAR) AS altered_cells
FROM unnest([
    'genres', 'spoken_languages', 'production_companies', 'production_countries', 'keywords', 'cast_list'
]) AS audited (cell_column)
LEFT JOIN list_cells USING (cell_column)
LEFT JOIN cell_readings AS plain ON plain.cell = list_cells.cell AND plain.reading = 'plain'
LEFT JOIN cell_readings AS repaired ON repaired.cell = list_cells.cell AND repaired.reading = 'repaired'
GROUP BY audited.cell_column
