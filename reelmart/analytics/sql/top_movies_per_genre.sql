SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, votes DESC, movie_id))::INT AS place,
       movie_id, title, votes, mean_rating
FROM (SELECT movie_id, count(*) AS votes, avg(rating) AS mean_rating FROM standing_ratings GROUP BY ALL)
JOIN movie_records USING (movie_id)
JOIN movie_genres USING (movie_id)
WHERE votes >= 20
QUALIFY place <= 10
