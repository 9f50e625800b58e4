SELECT id AS movie_id, item ->> 'name' AS crew_name, item ->> 'department' AS department, item ->> 'job' AS job
FROM credit_entries
WHERE cell_column = 'crew'
