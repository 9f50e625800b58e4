SELECT *, DATE '1970-01-01' + (rated_at // 86400)::INT AS vote_day
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rated_at BETWEEN 1 AND 4102444799
