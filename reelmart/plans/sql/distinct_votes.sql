SELECT user_id, movie_id, rated_at, vote_day, rating, min(export_date) AS first_export, count(*) AS deliveries
FROM valid_ratings
GROUP BY ALL
