WITH careers AS (
    SELECT person_id, movie_id, cell_column, count(*) OVER (PARTITION BY person_id, cell_column) AS movies
    FROM person_entries
    WHERE cell_column = 'cast_list' OR job = 'Director'
    GROUP BY person_id, movie_id, cell_column
)
SELECT director.person_id AS director_id, actor.person_id AS actor_id, count(*) AS shared_movies,
       count(*) / min(director.movies) AS director_share, count(*) / min(actor.movies) AS actor_share
FROM careers director
JOIN careers actor USING (movie_id)
WHERE director.cell_column = 'crew' AND actor.cell_column = 'cast_list' AND director.person_id <> actor.person_id
GROUP BY director.person_id, actor.person_id
HAVING count(*) >= 2
