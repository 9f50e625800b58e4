SELECT user_id, movie_id, make_timestamp(rated_at * 1000000) AS rated_time, rating, first_export, deliveries,
       movie_id IN (SELECT movie_id FROM movie_records) AS known_movie
FROM distinct_votes
