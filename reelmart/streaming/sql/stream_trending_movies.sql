SELECT chart_day, (row_number() OVER (PARTITION BY chart_day ORDER BY count(*) DESC, movie_id))::INT AS place,
       movie_id, count(*) AS votes
FROM (SELECT movie_id, vote_day + unnest([0, 1, 2, 3, 4, 5, 6]) AS chart_day FROM valid_ratings)
GROUP BY chart_day, movie_id
QUALIFY place <= 10
