SELECT user_id, genre, votes, mean_rating, user_mean, votes / user_votes AS vote_share,
       row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, mean_rating DESC, genre) = 1 AS favourite
FROM (
    SELECT user_id, genre, count(*) AS votes, avg(rating) AS mean_rating
    FROM standing_ratings
    JOIN movie_genres USING (movie_id)
    GROUP BY ALL
)
JOIN (
    SELECT user_id, count(*) AS user_votes, avg(rating) AS user_mean
    FROM standing_ratings
    SEMI JOIN movie_genres USING (movie_id)
    GROUP BY ALL
) USING (user_id)
