SELECT row_index, id, imdb_id, title, poster_url
FROM (
    SELECT row_number() OVER (ORDER BY id NULLS FIRST, short_id, title NULLS FIRST) - 1 AS row_index,
           id, short_id AS imdb_id, title
    FROM accepted
)
LEFT JOIN current_covers USING (imdb_id)
WHERE row_index < 10
