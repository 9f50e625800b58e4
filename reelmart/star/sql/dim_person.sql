WITH persons AS (
    SELECT person_id, first(name ORDER BY uses DESC, name) FILTER (name IS NOT NULL) AS person_name,
           count(DISTINCT name) AS spellings,
           count(DISTINCT movie_id) FILTER (cell_column = 'cast_list') AS cast_movies,
           count(DISTINCT movie_id) FILTER (cell_column = 'crew') AS crew_movies
    FROM (SELECT *, count(DISTINCT movie_id) OVER (PARTITION BY person_id, name) AS uses FROM person_entries)
    GROUP BY person_id
)
SELECT person_id, person_name, spellings,
       greatest(count(person_name) OVER (PARTITION BY person_name) - 1, 0) AS namesakes, cast_movies, crew_movies
FROM persons
