SELECT genre, vote_day, count(*) AS votes, avg(rating) AS mean_rating
FROM distinct_votes
JOIN movie_genres USING (movie_id)
GROUP BY ALL
