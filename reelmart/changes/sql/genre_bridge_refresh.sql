SELECT movie_id, genre, CASE WHEN was IS NULL THEN 'added' WHEN stays IS NULL THEN 'deleted' ELSE 'kept' END AS change
FROM (SELECT *, true AS was FROM movie_genres)
FULL JOIN (
    SELECT movie_id, genre, true AS stays FROM movie_genres ANTI JOIN last_updates USING (movie_id)
    UNION ALL SELECT movie_id, name, true FROM list_links WHERE cell_column = 'updated_genres'
) USING (movie_id, genre)
