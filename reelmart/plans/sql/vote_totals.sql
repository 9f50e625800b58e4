-- Rounding goes through text, so that a mean that prints as 3.15 gives 3.2.
SELECT movie_id, count(*) AS vote_count, avg(rating) AS vote_mean,
       try_cast(avg(rating)::VARCHAR AS DECIMAL(10, 1)) AS vote_average
FROM ratings
GROUP BY movie_id
