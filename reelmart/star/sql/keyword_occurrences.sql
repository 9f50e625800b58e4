-- The stable keyword bridge without its key.
SELECT *, row_number() OVER (PARTITION BY movie_id, list_position, keyword) AS occurrence
FROM (
    SELECT id AS movie_id, (generate_subscripts(names, 1) - 1)::INT AS list_position, unnest(names) AS keyword
    FROM movie_keywords
    JOIN cell_readings ON cell = keywords AND reading = 'plain'
)
