WITH triples AS (SELECT * FROM movie_genres JOIN keyword_links USING (movie_id))
SELECT genre, keyword, movies, genre_movies, keyword_movies,
       movies * (SELECT count(DISTINCT movie_id) FROM triples) / (genre_movies * keyword_movies) AS lift
FROM (SELECT genre, keyword, count(*) AS movies FROM triples GROUP BY ALL)
JOIN (SELECT genre, count(DISTINCT movie_id) AS genre_movies FROM triples GROUP BY ALL) USING (genre)
JOIN (SELECT keyword, count(DISTINCT movie_id) AS keyword_movies FROM triples GROUP BY ALL) USING (keyword)
WHERE movies >= 3
