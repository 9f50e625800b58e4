SELECT movie_id, title, substr(imdb_id, 3, 100) AS imdb_id, status, popularity, revenue, update_id AS last_update_id
FROM last_updates
WHERE NOT removed
UNION ALL
SELECT movie_id, title, short_id, status, popularity, revenue, NULL
FROM movie_records
ANTI JOIN last_updates USING (movie_id)
