WITH months AS (
    SELECT movie_id, date_trunc('month', vote_day)::DATE AS month_start, count(*) AS votes, sum(rating) AS rating_sum
    FROM distinct_votes
    GROUP BY ALL
)
SELECT movie_id, month_start, votes, rating_sum / votes AS mean_rating,
       (sum(votes) OVER so_far)::BIGINT AS running_votes,
       sum(rating_sum) OVER so_far / sum(votes) OVER so_far AS running_mean,
       sum(rating_sum) OVER recent / sum(votes) OVER recent AS recent_mean
FROM months
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start),
       recent AS (PARTITION BY movie_id ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)
