SELECT user_id, movie_id, rating, rated_at, min(rated_at) OVER (PARTITION BY user_id, movie_id) AS first_rated_at
FROM valid_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
