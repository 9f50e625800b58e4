SELECT films.short_id AS imdb_id, title, name AS genre
FROM accepted AS films
JOIN list_elements USING (id)
WHERE cell_column = 'genres' AND name IS NOT NULL
