SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS votes, avg(rating) AS mean_rating
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM (SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause FROM valid_ratings)
)
GROUP BY user_id, sitting
