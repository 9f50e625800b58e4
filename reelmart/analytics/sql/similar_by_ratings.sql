WITH rated AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm FROM standing_ratings)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id))::INT AS place,
       similar_id, common_users, similarity
FROM (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users,
           sum(a.rating * b.rating) / min(a.norm * b.norm) AS similarity
    FROM rated AS a
    JOIN rated AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
)
WHERE common_users >= 5
QUALIFY place <= 10
