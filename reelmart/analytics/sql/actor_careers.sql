SELECT actor_name, movies, first_year, last_year, total_revenue, mean_rating, main_genre
FROM (
    SELECT actor_name, count(*) AS movies, min(release_year) AS first_year, max(release_year) AS last_year,
           sum(known_revenue)::DECIMAL(38, 0) AS total_revenue
    FROM movie_actors
    JOIN movie_records USING (movie_id)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT actor_name, avg(rating) AS mean_rating
    FROM movie_actors
    JOIN movie_records USING (movie_id)
    JOIN standing_ratings USING (movie_id)
    GROUP BY ALL
) USING (actor_name)
LEFT JOIN (
    SELECT actor_name, genre AS main_genre
    FROM movie_actors
    JOIN movie_genres USING (movie_id)
    GROUP BY actor_name, genre
    QUALIFY row_number() OVER (PARTITION BY actor_name ORDER BY count(*) DESC, genre) = 1
) USING (actor_name)
