WITH roles AS (SELECT *, count(*) OVER (PARTITION BY actor_name) AS movies FROM movie_actors)
SELECT a.actor_name AS actor_a, b.actor_name AS actor_b, count(*) AS shared_movies,
       count(*) / (a.movies + b.movies - count(*)) AS overlap
FROM roles AS a
JOIN roles AS b ON a.movie_id = b.movie_id AND a.actor_name < b.actor_name
GROUP BY a.actor_name, b.actor_name, a.movies, b.movies
HAVING count(*) >= 2
