WITH films AS (
    SELECT *
    FROM movie_records
    LEFT JOIN (
        SELECT movie_id, count(*) AS own_votes, sum(rating) AS rating_sum FROM standing_ratings GROUP BY ALL
    ) USING (movie_id)
    WHERE release_year IS NOT NULL
), memberships AS (
    SELECT DISTINCT level, movie_id, if(level LIKE 'genre%', genre, NULL) AS genre
    FROM (SELECT *, unnest(['genre_year', 'genre', 'year', 'all']) AS level FROM movie_genres)
)
SELECT level, genre, if(level LIKE '%year', release_year, NULL) AS release_year, count(*) AS movies,
       sum(known_revenue)::DECIMAL(38, 0) AS total_revenue, avg(known_runtime) AS mean_runtime,
       coalesce(sum(own_votes), 0)::BIGINT AS votes, sum(rating_sum) / sum(own_votes) AS mean_rating
FROM films
JOIN memberships USING (movie_id)
GROUP BY 1, 2, 3
