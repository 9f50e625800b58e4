WITH produced AS (
    SELECT movie_id, name AS country, release_year // 10 * 10 AS decade,
           count(*) OVER (PARTITION BY country, decade) AS country_movies
    FROM movie_records
    JOIN list_links USING (movie_id)
    WHERE cell_column = 'production_countries' AND release_year IS NOT NULL
)
SELECT country, decade, name AS language, count(*) AS movies, country_movies, count(*) / country_movies AS movie_share
FROM produced
JOIN list_links USING (movie_id)
WHERE cell_column = 'spoken_languages'
GROUP BY country, decade, name, country_movies
