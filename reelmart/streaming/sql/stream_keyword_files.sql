SELECT file_path, fields[1] AS movie_id, unnest(names) AS keyword
FROM landed_records
JOIN cell_readings ON cell = fields[2] AND reading = 'plain'
WHERE feed = 'keywords'
