WITH described AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS keywords FROM keyword_links)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS shared_keywords,
       count(*) / (a.keywords + b.keywords - count(*)) AS similarity
FROM described AS a
JOIN described AS b ON a.keyword = b.keyword AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.keywords, b.keywords
HAVING shared_keywords >= 3 AND similarity >= 0.5
