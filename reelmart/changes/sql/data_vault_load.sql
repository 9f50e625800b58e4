-- 'export' sorts before 'update', so the least source is the first load that brought the row.
WITH films AS (
    SELECT movie_id, title, status, 'export' AS origin FROM accepted WHERE movie_id IS NOT NULL
    UNION ALL SELECT movie_id, title, status, 'update' FROM usable_updates WHERE NOT removed
), links AS (
    SELECT movie_id, name AS genre, if(cell_column = 'genres', 'export', 'update') AS origin
    FROM list_links
    WHERE cell_column IN ('genres', 'delivered_genres')
)
SELECT 'hub_movie' AS structure, movie_id, NULL AS genre, NULL AS title, NULL AS status, min(origin) AS record_source
FROM films
GROUP BY movie_id
UNION ALL SELECT 'hub_genre', NULL, genre, NULL, NULL, min(origin) FROM links GROUP BY genre
UNION ALL SELECT 'link_movie_genre', movie_id, genre, NULL, NULL, min(origin) FROM links GROUP BY movie_id, genre
UNION ALL SELECT 'sat_movie', movie_id, NULL, title, status, min(origin) FROM films GROUP BY movie_id, title, status
